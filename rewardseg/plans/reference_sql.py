"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over views named ``sessions``, ``users``,
``flights`` and ``hotels``. The test suite runs them in DuckDB and compares
their rows with the Spark jobs. They are plain, direct formulations -- the
Spark jobs are planned for scale, these only for clarity.
"""

from __future__ import annotations

from itertools import combinations, product

# Standard parameters: cutoff, session minimum, threshold, reference day.
_SINCE = "TIMESTAMP '2023-01-04 00:00:00'"
_AS_OF = "DATE '2023-09-01'"

_COHORT = f"""cohort AS (
    SELECT user_id, COUNT(*) AS session_count
    FROM sessions
    WHERE session_start >= {_SINCE} AND user_id IS NOT NULL
    GROUP BY user_id
    HAVING COUNT(*) >= 8
)"""

_DETAIL = f"""detail AS (
    SELECT s.*, u.* EXCLUDE (user_id), f.* EXCLUDE (trip_id), h.* EXCLUDE (trip_id)
    FROM sessions s
    LEFT JOIN users u ON s.user_id = u.user_id
    LEFT JOIN flights f ON s.trip_id = f.trip_id
    LEFT JOIN hotels h ON s.trip_id = h.trip_id
    WHERE s.session_start >= {_SINCE} AND s.user_id IN (SELECT user_id FROM cohort)
)"""


def _planar(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    dlon = f"(({lon2}) - ({lon1})) * cos(({lat1}) / 57.3::DOUBLE)"
    return f"(111.19::DOUBLE * sqrt((({lat2}) - ({lat1})) * (({lat2}) - ({lat1})) + ({dlon}) * ({dlon})))"


_ROUTE_KM = _planar("home_airport_lat", "home_airport_lon", "destination_airport_lat", "destination_airport_lon")

_FLAGS = f"""stats AS (
    SELECT user_id,
        COUNT(*) AS n_rows,
        COUNT(*) FILTER (WHERE flight_discount) AS n_fd,
        SUM(flight_discount_amount) AS s_fda,
        COUNT(flight_discount_amount) AS n_fda,
        SUM(flight_discount_amount * base_fare_usd) AS s_ads,
        SUM({_ROUTE_KM}) AS s_km,
        SUM(hotel_discount_amount) AS s_hda,
        SUM(checked_bags) AS s_bags,
        COUNT(*) FILTER (WHERE cancellation) AS n_cancel,
        COUNT(*) FILTER (WHERE flight_booked) AS n_fb,
        COUNT(*) FILTER (WHERE hotel_booked) AS n_hb
    FROM detail
    GROUP BY user_id
),
indexed AS (
    SELECT *,
        CAST(s_ads AS DOUBLE) / NULLIF(s_km, 0) * (CAST(n_fd AS DOUBLE) / n_rows)
            * (CAST(s_fda AS DOUBLE) / NULLIF(n_fda, 0)) AS bargain_hunter_index
    FROM stats
),
flags AS (
    SELECT user_id,
        CASE WHEN COALESCE(s_hda, 0) = 0 THEN 1 ELSE 0 END AS free_hotel_meal_segment,
        CASE WHEN COALESCE(s_bags, 0) = 0 THEN 1 ELSE 0 END AS free_checked_bag_segment,
        CASE WHEN n_cancel > 0 THEN 1 ELSE 0 END AS no_cancellation_fees_segment,
        CASE WHEN bargain_hunter_index > 0.0001 THEN 1 ELSE 0 END AS exclusive_discounts_segment,
        CASE WHEN n_fb > 0 AND n_hb = 0 THEN 1 ELSE 0 END AS one_night_hotel_free_with_flight_segment
    FROM indexed
),
segments AS (
    SELECT user_id,
        CASE
            WHEN free_checked_bag_segment = 1 THEN 'free_checked_bag_segment'
            WHEN free_hotel_meal_segment = 1 THEN 'free_hotel_meal_segment'
            WHEN no_cancellation_fees_segment = 1 THEN 'no_cancellation_fees_segment'
            WHEN exclusive_discounts_segment = 1 THEN 'exclusive_discounts_segment'
            WHEN one_night_hotel_free_with_flight_segment = 1 THEN 'one_night_hotel_free_with_flight_segment'
            ELSE 'free_checked_bag_segment'
        END AS assigned_segment
    FROM flags
)"""

_WITH_FLAGS = f"WITH {_COHORT},\n{_DETAIL},\n{_FLAGS}\n"
_WITH_DETAIL = f"WITH {_COHORT},\n{_DETAIL}\n"

_FLAG_NAMES = (
    "free_hotel_meal_segment",
    "free_checked_bag_segment",
    "no_cancellation_fees_segment",
    "exclusive_discounts_segment",
    "one_night_hotel_free_with_flight_segment",
)
_PRIORITY = (
    "free_checked_bag_segment",
    "free_hotel_meal_segment",
    "no_cancellation_fees_segment",
    "exclusive_discounts_segment",
    "one_night_hotel_free_with_flight_segment",
)

# ------------------------------------------------------------ row level

SESSIONS_SINCE_CUTOFF_SQL = f"SELECT * FROM sessions WHERE session_start >= {_SINCE}"

ACTIVE_COHORT_SQL = f"WITH {_COHORT} SELECT user_id, session_count FROM cohort"

COHORT_SESSIONS_SQL = f"WITH {_COHORT} SELECT * FROM sessions WHERE user_id IN (SELECT user_id FROM cohort)"

SESSIONS_WITH_USERS_SQL = (
    "SELECT s.*, u.* EXCLUDE (user_id) FROM sessions s LEFT JOIN users u ON s.user_id = u.user_id"
)

SESSIONS_WITH_TRIPS_SQL = """SELECT s.*, f.* EXCLUDE (trip_id), h.* EXCLUDE (trip_id)
FROM sessions s
LEFT JOIN flights f ON s.trip_id = f.trip_id
LEFT JOIN hotels h ON s.trip_id = h.trip_id"""

COHORT_DETAIL_SQL = _WITH_DETAIL + "SELECT * FROM detail"

SESSION_SECONDS_SQL = """SELECT session_id, user_id,
    date_diff('microsecond', session_start, session_end) / 1000000.0 AS session_seconds
FROM sessions"""

USER_AGE_SQL = f"""SELECT user_id, birthdate,
    CAST(year({_AS_OF}) - year(birthdate)
        - CASE WHEN month({_AS_OF}) < month(birthdate)
                 OR (month({_AS_OF}) = month(birthdate) AND day({_AS_OF}) < day(birthdate))
               THEN 1 ELSE 0 END AS INTEGER) AS age
FROM users"""

USER_TENURE_SQL = f"""SELECT user_id, sign_up_date,
    CAST(12 * (year({_AS_OF}) - year(sign_up_date)) + month({_AS_OF}) - month(sign_up_date)
        - CASE WHEN day({_AS_OF}) < day(sign_up_date) THEN 1 ELSE 0 END AS INTEGER) AS sign_up_since_months
FROM users"""

USER_INDICATORS_SQL = (
    "SELECT user_id, CAST(married AS INTEGER) AS married, CAST(has_children AS INTEGER) AS has_children FROM users"
)

# ------------------------------------------------------------ per user

_SESSION_STATS_COLUMNS = """
    SUM(CAST(flight_discount AS INTEGER)) AS num_flight_discount,
    SUM(CAST(hotel_discount AS INTEGER)) AS num_hotel_discount,
    CAST(SUM(flight_discount_amount) AS DOUBLE) / NULLIF(COUNT(flight_discount_amount), 0) AS avg_flight_discount_amount,
    CAST(SUM(hotel_discount_amount) AS DOUBLE) / NULLIF(COUNT(hotel_discount_amount), 0) AS avg_hotel_discount_amount,
    SUM(CAST(flight_booked AS INTEGER)) AS num_flight_booked,
    SUM(CAST(hotel_booked AS INTEGER)) AS num_hotel_booked,
    AVG(page_clicks) AS avg_page_clicks,
    MIN(page_clicks) AS min_page_clicks,
    MAX(page_clicks) AS max_page_clicks,
    STDDEV_SAMP(page_clicks) AS std_page_clicks,
    SUM(CAST(cancellation AS INTEGER)) AS num_cancellation"""

_FLIGHT_STATS_COLUMNS = """
    SUM(seats) AS total_seats,
    AVG(seats) AS avg_seats,
    MIN(seats) AS min_seats,
    MAX(seats) AS max_seats,
    SUM(CAST(return_flight_booked AS INTEGER)) AS num_return_flight_booked,
    SUM(checked_bags) AS total_checked_bags,
    AVG(checked_bags) AS avg_checked_bags,
    MIN(checked_bags) AS min_checked_bags,
    MAX(checked_bags) AS max_checked_bags,
    SUM(base_fare_usd) AS total_base_fare_usd,
    CAST(SUM(base_fare_usd) AS DOUBLE) / NULLIF(COUNT(base_fare_usd), 0) AS avg_base_fare_usd,
    MIN(base_fare_usd) AS min_base_fare_usd,
    MAX(base_fare_usd) AS max_base_fare_usd,
    STDDEV_SAMP(CAST(base_fare_usd AS DOUBLE)) AS std_base_fare_usd"""

_HOTEL_STATS_COLUMNS = """
    SUM(rooms) AS total_rooms,
    AVG(rooms) AS avg_rooms,
    MIN(rooms) AS min_rooms,
    MAX(rooms) AS max_rooms,
    SUM(hotel_per_room_usd) AS total_hotel_per_room_usd,
    CAST(SUM(hotel_per_room_usd) AS DOUBLE) / NULLIF(COUNT(hotel_per_room_usd), 0) AS avg_hotel_per_room_usd,
    MIN(hotel_per_room_usd) AS min_hotel_per_room_usd,
    MAX(hotel_per_room_usd) AS max_hotel_per_room_usd,
    STDDEV_SAMP(CAST(hotel_per_room_usd AS DOUBLE)) AS std_hotel_per_room_usd"""

SESSION_STATS_SQL = _WITH_DETAIL + f"SELECT user_id,{_SESSION_STATS_COLUMNS}\nFROM detail GROUP BY user_id"
FLIGHT_STATS_SQL = _WITH_DETAIL + f"SELECT user_id,{_FLIGHT_STATS_COLUMNS}\nFROM detail GROUP BY user_id"
HOTEL_STATS_SQL = _WITH_DETAIL + f"SELECT user_id,{_HOTEL_STATS_COLUMNS}\nFROM detail GROUP BY user_id"

_DEMOGRAPHICS = f"""birthdate,
    CAST(year({_AS_OF}) - year(birthdate)
        - CASE WHEN month({_AS_OF}) < month(birthdate)
                 OR (month({_AS_OF}) = month(birthdate) AND day({_AS_OF}) < day(birthdate))
               THEN 1 ELSE 0 END AS INTEGER) AS age,
    gender,
    CAST(married AS INTEGER) AS married,
    CAST(has_children AS INTEGER) AS has_children,
    home_country, home_city, home_airport, home_airport_lat, home_airport_lon, sign_up_date,
    CAST(12 * (year({_AS_OF}) - year(sign_up_date)) + month({_AS_OF}) - month(sign_up_date)
        - CASE WHEN day({_AS_OF}) < day(sign_up_date) THEN 1 ELSE 0 END AS INTEGER) AS sign_up_since_months"""

USER_DEMOGRAPHICS_SQL = f"""WITH {_COHORT}
SELECT c.user_id, {_DEMOGRAPHICS}
FROM cohort c LEFT JOIN users u ON c.user_id = u.user_id"""

DISCOUNT_PROPORTIONS_SQL = _WITH_DETAIL + """SELECT user_id,
    CAST(COUNT(*) FILTER (WHERE flight_discount) AS DOUBLE) / COUNT(*) AS discount_flight_proportion,
    CAST(COUNT(*) FILTER (WHERE hotel_discount) AS DOUBLE) / COUNT(*) AS discount_hotel_proportion
FROM detail GROUP BY user_id"""

DISCOUNT_SAVINGS_SQL = _WITH_DETAIL + """SELECT user_id,
    CAST(SUM(flight_discount_amount) AS DOUBLE) / NULLIF(COUNT(flight_discount_amount), 0) AS average_flight_discount,
    CAST(SUM(flight_discount_amount * base_fare_usd) AS DOUBLE)
        / NULLIF(COUNT(flight_discount_amount * base_fare_usd), 0) AS ads,
    CAST(SUM(hotel_discount_amount) AS DOUBLE) / NULLIF(COUNT(hotel_discount_amount), 0) AS average_hotel_discount,
    CAST(SUM(hotel_discount_amount * hotel_per_room_usd) AS DOUBLE)
        / NULLIF(COUNT(hotel_discount_amount * hotel_per_room_usd), 0) AS ads_hotel
FROM detail GROUP BY user_id"""

SAVINGS_PER_KM_SQL = _WITH_DETAIL + f"""SELECT user_id,
    CAST(SUM(flight_discount_amount * base_fare_usd) AS DOUBLE) / NULLIF(SUM({_ROUTE_KM}), 0) AS ads_per_km
FROM detail GROUP BY user_id"""

MEAN_SESSION_TIME_SQL = _WITH_DETAIL + """SELECT user_id,
    AVG(date_diff('microsecond', session_start, session_end) / 1000000.0) AS mean_session_time_sec
FROM detail GROUP BY user_id"""

BARGAIN_INDEX_SQL = _WITH_FLAGS + "SELECT user_id, bargain_hunter_index FROM indexed"

USER_PROFILE_SQL = _WITH_FLAGS + f""", profile AS (
    SELECT user_id,{_SESSION_STATS_COLUMNS},{_FLIGHT_STATS_COLUMNS},{_HOTEL_STATS_COLUMNS},
        CAST(COUNT(*) FILTER (WHERE hotel_discount) AS DOUBLE) / COUNT(*) AS discount_hotel_proportion,
        CAST(SUM(flight_discount_amount * base_fare_usd) AS DOUBLE)
            / NULLIF(COUNT(flight_discount_amount * base_fare_usd), 0) AS ads,
        CAST(SUM(hotel_discount_amount * hotel_per_room_usd) AS DOUBLE)
            / NULLIF(COUNT(hotel_discount_amount * hotel_per_room_usd), 0) AS ads_hotel,
        AVG(date_diff('microsecond', session_start, session_end) / 1000000.0) AS mean_session_time_sec
    FROM detail GROUP BY user_id
)
SELECT p.* EXCLUDE (discount_hotel_proportion, ads, ads_hotel, mean_session_time_sec),
    {_DEMOGRAPHICS},
    CAST(i.n_fd AS DOUBLE) / i.n_rows AS discount_flight_proportion,
    CAST(i.s_fda AS DOUBLE) / NULLIF(i.n_fda, 0) AS average_flight_discount,
    p.ads,
    CAST(i.s_ads AS DOUBLE) / NULLIF(i.s_km, 0) AS ads_per_km,
    p.discount_hotel_proportion,
    p.avg_hotel_discount_amount AS average_hotel_discount,
    p.ads_hotel,
    p.mean_session_time_sec,
    i.bargain_hunter_index,
    f.* EXCLUDE (user_id)
FROM profile p
JOIN indexed i ON p.user_id = i.user_id
JOIN flags f ON p.user_id = f.user_id
LEFT JOIN users u ON p.user_id = u.user_id"""

# ------------------------------------------------------------ rules

SEGMENT_FLAGS_SQL = _WITH_FLAGS + "SELECT * FROM flags"


def _single_flag(name: str) -> str:
    return _WITH_FLAGS + f"SELECT user_id, {name} FROM flags"


FLAG_CHECKED_BAG_SQL = _single_flag("free_checked_bag_segment")
FLAG_HOTEL_MEAL_SQL = _single_flag("free_hotel_meal_segment")
FLAG_CANCELLATION_SQL = _single_flag("no_cancellation_fees_segment")
FLAG_DISCOUNTS_SQL = _single_flag("exclusive_discounts_segment")
FLAG_HOTEL_NIGHT_SQL = _single_flag("one_night_hotel_free_with_flight_segment")

MULTI_FLAG_USERS_SQL = _WITH_FLAGS + f"""SELECT *, CAST({' + '.join(_FLAG_NAMES)} AS INTEGER) AS flag_count
FROM flags WHERE {' + '.join(_FLAG_NAMES)} > 1"""

FLAG_OVERLAP_COUNTS_SQL = _WITH_FLAGS + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS flag_a, '{b}' AS flag_b, COUNT(*) FILTER (WHERE {a} = 1 AND {b} = 1) AS users FROM flags"
    for a, b in product(_FLAG_NAMES, _FLAG_NAMES)
)

SEGMENT_TOTALS_SQL = _WITH_FLAGS + "SELECT " + ", ".join(
    [f"CAST(SUM({n}) AS BIGINT) AS total_{n}" for n in _PRIORITY] + ["COUNT(user_id) AS total_users"]
) + " FROM flags"

RULE_SEGMENTATION_SQL = _WITH_FLAGS + "SELECT user_id, assigned_segment FROM segments"

SEGMENT_COUNTS_SQL = _WITH_FLAGS + """SELECT assigned_segment, COUNT(*) AS count
FROM segments GROUP BY assigned_segment ORDER BY count DESC, assigned_segment"""

SEGMENT_DISTRIBUTION_SQL = _WITH_FLAGS + ", ranks(rank, assigned_segment) AS (VALUES " + ", ".join(
    f"({i + 1}, '{n}')" for i, n in enumerate(_PRIORITY)
) + """)
SELECT r.rank, r.assigned_segment,
    (SELECT COUNT(*) FROM segments s WHERE s.assigned_segment = r.assigned_segment) AS users,
    (SELECT COUNT(*) FROM segments) AS total_users
FROM ranks r ORDER BY r.rank"""

SEGMENTATION_PREVIEW_SQL = _WITH_FLAGS + "SELECT user_id, assigned_segment FROM segments ORDER BY user_id LIMIT 5"

# ------------------------------------------------------------ routes

_ROUTES = """routes AS (
    SELECT t.trip_id, t.user_id, u.home_airport_lat AS lat1, u.home_airport_lon AS lon1,
        d.lat2, d.lon2
    FROM (SELECT DISTINCT trip_id, user_id FROM sessions
          WHERE NOT cancellation AND trip_id IS NOT NULL AND user_id IS NOT NULL) t
    JOIN (SELECT DISTINCT trip_id, destination_airport_lat AS lat2, destination_airport_lon AS lon2
          FROM flights) d ON t.trip_id = d.trip_id
    LEFT JOIN users u ON t.user_id = u.user_id
)"""

_P1, _P2 = "radians(lat1)", "radians(lat2)"
_DP, _DL = "(radians(lat2) - radians(lat1))", "(radians(lon2) - radians(lon1))"
_THETA = f"sqrt({_DP} * {_DP} + ({_DL} * cos({_P1})) * ({_DL} * cos({_P1})))"
_H = f"(sin({_DP} / 2) * sin({_DP} / 2) + cos({_P1}) * cos({_P2}) * sin({_DL} / 2) * sin({_DL} / 2))"
_A, _B = "6378.137::DOUBLE", "6356.7523::DOUBLE"
_R = (
    f"sqrt((pow({_A} * cos({_P1}), 4) + pow({_B} * sin({_P1}), 4))"
    f" / (pow({_A} * cos({_P1}), 2) + pow({_B} * sin({_P1}), 2)))"
)

_DISTANCES = {
    "planar": _planar("lat1", "lon1", "lat2", "lon2"),
    "great_circle": (
        f"2 * 6371.0 * atan2(sqrt(CASE WHEN {_H} > 1 THEN 1.0 ELSE {_H} END),"
        f" sqrt(1 - CASE WHEN {_H} > 1 THEN 1.0 ELSE {_H} END))"
    ),
    "equatorial": f"{_A} * {_THETA}",
    "oblate_scaled": f"{_A} * {_THETA} * {_R}",
}


def _route_distance(formula: str) -> str:
    return f"WITH {_ROUTES}\nSELECT *, {_DISTANCES[formula]} AS distance FROM routes"


ROUTE_DISTANCE_PLANAR_SQL = _route_distance("planar")
ROUTE_DISTANCE_GREAT_CIRCLE_SQL = _route_distance("great_circle")
ROUTE_DISTANCE_EQUATORIAL_SQL = _route_distance("equatorial")
ROUTE_DISTANCE_OBLATE_SCALED_SQL = _route_distance("oblate_scaled")
DISTANCE_SQL_FUNCTIONS_SQL = f"""WITH {_ROUTES}
SELECT trip_id, user_id, {_DISTANCES['planar']} AS planar, {_DISTANCES['oblate_scaled']} AS oblate FROM routes"""

# ------------------------------------------------------------ catalog

_TABLES = ("sessions", "users", "flights", "hotels")

LOAD_TABLES_CHECKED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in _TABLES
)

_SPARK_TYPE = """CASE lower(data_type)
        WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string'
        WHEN 'timestamp' THEN 'timestamp_ntz' ELSE lower(data_type) END"""

TABLE_COLUMNS_SQL = f"""SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
    {_SPARK_TYPE} AS data_type
FROM information_schema.columns
WHERE table_name IN ('sessions', 'users', 'flights', 'hotels')"""

TABLE_COLUMN_LISTS_SQL = """SELECT table_name, string_agg(column_name, ', ' ORDER BY ordinal_position) AS columns
FROM information_schema.columns
WHERE table_name IN ('sessions', 'users', 'flights', 'hotels')
GROUP BY table_name"""

# ------------------------------------------------------------ features

_FEATURE_NAMES = (
    "avg_hotel_discount_amount",
    "avg_checked_bags",
    "num_cancellation",
    "bargain_hunter_index",
    "num_flight_booked",
    "num_hotel_booked",
)

_FEATURES = f"""features AS (
    SELECT d.user_id,
        CAST(SUM(hotel_discount_amount) AS DOUBLE) / NULLIF(COUNT(hotel_discount_amount), 0) AS avg_hotel_discount_amount,
        CAST(AVG(checked_bags) AS DOUBLE) AS avg_checked_bags,
        CAST(SUM(CAST(cancellation AS INTEGER)) AS DOUBLE) AS num_cancellation,
        ANY_VALUE(i.bargain_hunter_index) AS bargain_hunter_index,
        CAST(SUM(CAST(flight_booked AS INTEGER)) AS DOUBLE) AS num_flight_booked,
        CAST(SUM(CAST(hotel_booked AS INTEGER)) AS DOUBLE) AS num_hotel_booked
    FROM detail d JOIN indexed i ON d.user_id = i.user_id
    GROUP BY d.user_id
)"""

_WITH_FEATURES = _WITH_FLAGS + f", {_FEATURES}\n"

CLUSTER_FEATURES_SQL = _WITH_FEATURES + "SELECT * FROM features"

_IMPUTED = "imputed AS (SELECT user_id, " + ", ".join(
    f"COALESCE({f}, AVG({f}) OVER ()) AS {f}" for f in _FEATURE_NAMES
) + " FROM features)"

FEATURE_IMPUTATION_SQL = _WITH_FEATURES + f", {_IMPUTED}\nSELECT * FROM imputed"

FEATURE_STANDARDIZATION_SQL = _WITH_FEATURES + f", {_IMPUTED}\nSELECT user_id, " + ", ".join(
    f"CASE WHEN MIN({f}) OVER () = MAX({f}) OVER () THEN 0.0"
    f" ELSE ({f} - AVG({f}) OVER ()) / STDDEV_POP({f}) OVER () END AS {f}"
    for f in _FEATURE_NAMES
) + " FROM imputed"

_BINNED = "binned AS (SELECT user_id, " + ", ".join(
    f"CASE WHEN {f} IS NULL THEN NULL WHEN MIN({f}) OVER () = MAX({f}) OVER () THEN 1"
    f" ELSE CAST(LEAST(floor(10 * ({f} - MIN({f}) OVER ()) / (MAX({f}) OVER () - MIN({f}) OVER ())) + 1, 10)"
    f" AS INTEGER) END AS {f}"
    for f in _FEATURE_NAMES
) + " FROM features)"

FEATURE_HISTOGRAMS_SQL = _WITH_FEATURES + f", {_BINNED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {f} AS bin, COUNT(*) AS users FROM binned WHERE {f} IS NOT NULL GROUP BY {f}"
    for f in _FEATURE_NAMES
)

FEATURE_PAIR_DENSITY_SQL = _WITH_FEATURES + f", {_BINNED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {a} AS bin_a, {b} AS bin_b, COUNT(*) AS users"
    f" FROM binned WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"
    for a, b in combinations(_FEATURE_NAMES, 2)
)

SEGMENT_FEATURE_MEANS_SQL = _WITH_FEATURES + "SELECT s.assigned_segment, COUNT(*) AS users, " + ", ".join(
    f"AVG(f.{f}) AS mean_{f}" for f in _FEATURE_NAMES
) + " FROM segments s LEFT JOIN features f ON s.user_id = f.user_id GROUP BY s.assigned_segment"

# ------------------------------------------------------------ streams

SESSION_LENGTH_STREAM_SQL = """SELECT session_id, user_id, session_start,
    date_diff('microsecond', session_start, session_end) / 1000000.0 AS session_seconds
FROM sessions"""


# ------------------------------------------------------------ fixed-start k-means

_F = _FEATURE_NAMES
_ROUNDS = 10

_STANDARDIZED = (
    "standardized AS MATERIALIZED (SELECT user_id, "
    + ", ".join(
        f"CASE WHEN MIN({f}) OVER () = MAX({f}) OVER () THEN 0.0"
        f" ELSE ({f} - AVG({f}) OVER ()) / STDDEV_POP({f}) OVER () END AS {f}"
        for f in _F
    )
    + " FROM imputed)"
)

_START = (
    "firsts AS MATERIALIZED (SELECT "
    + ", ".join(_F)
    + ", MIN(md5(CAST(user_id AS VARCHAR))) AS h FROM standardized GROUP BY "
    + ", ".join(_F)
    + "),\nc0 AS MATERIALIZED (SELECT CAST(row_number() OVER (ORDER BY h) - 1 AS INTEGER) AS k, "
    + ", ".join(_F)
    + " FROM firsts ORDER BY h LIMIT 5)"
)


def _assign(r: int) -> str:
    dist = "round(sqrt(" + " + ".join(f"(s.{f} - c.{f}) * (s.{f} - c.{f})" for f in _F) + "), 9)"
    return (
        f"a{r} AS MATERIALIZED (SELECT user_id, cluster FROM (SELECT s.user_id, c.k AS cluster,"
        f" row_number() OVER (PARTITION BY s.user_id ORDER BY {dist}, c.k) AS rn"
        f" FROM standardized s, c{r} c) WHERE rn = 1)"
    )


def _update(r: int) -> str:
    means = ", ".join(f"AVG(s.{f}) AS {f}" for f in _F)
    keep = ", ".join(f"COALESCE(m.{f}, c.{f}) AS {f}" for f in _F)
    return (
        f"c{r + 1} AS MATERIALIZED (SELECT c.k, {keep} FROM c{r} c LEFT JOIN"
        f" (SELECT a.cluster, {means} FROM a{r} a JOIN standardized s ON a.user_id = s.user_id"
        f" GROUP BY a.cluster) m ON c.k = m.cluster)"
    )


_KMEANS = (
    _WITH_FEATURES
    + f", {_IMPUTED},\n{_STANDARDIZED},\n{_START},\n"
    + ",\n".join(f"{_assign(r)},\n{_update(r)}" for r in range(_ROUNDS))
    + f",\n{_assign(_ROUNDS)}\n"
)

KMEANS_FIXED_START_SQL = _KMEANS + f"SELECT user_id, cluster FROM a{_ROUNDS}"

CLUSTER_CENTERS_SQL = _KMEANS + f"SELECT k AS cluster, {', '.join(_F)} FROM c{_ROUNDS} ORDER BY k"

CLUSTER_SIZES_SQL = _KMEANS + f"SELECT cluster, COUNT(*) AS users FROM a{_ROUNDS} GROUP BY cluster ORDER BY cluster"

CLUSTER_FEATURE_MEANS_SQL = (
    _KMEANS
    + "SELECT a.cluster, COUNT(*) AS users, "
    + ", ".join(f"AVG(f.{f}) AS mean_{f}" for f in _F)
    + f" FROM a{_ROUNDS} a JOIN features f ON a.user_id = f.user_id GROUP BY a.cluster ORDER BY a.cluster"
)

SILHOUETTE_EXACT_SQL = (
    _KMEANS
    + f""", labeled AS MATERIALIZED (SELECT s.*, a.cluster FROM standardized s JOIN a{_ROUNDS} a ON s.user_id = a.user_id),
sizes AS (SELECT cluster, COUNT(*) AS n FROM labeled GROUP BY cluster),
pair_sums AS (
    SELECT p.user_id, p.cluster AS own, q.cluster AS other,
        SUM(sqrt({' + '.join(f'(p.{f} - q.{f}) * (p.{f} - q.{f})' for f in _F)})) AS d
    FROM labeled p, labeled q
    GROUP BY p.user_id, p.cluster, q.cluster
),
per_user AS (
    SELECT ps.user_id,
        MAX(CASE WHEN ps.other = ps.own THEN ps.d / NULLIF(sz.n - 1, 0) END) AS a,
        MIN(CASE WHEN ps.other <> ps.own THEN ps.d / sz.n END) AS b,
        MAX(CASE WHEN ps.other = ps.own THEN sz.n END) AS own_n
    FROM pair_sums ps JOIN sizes sz ON ps.other = sz.cluster
    GROUP BY ps.user_id
)
SELECT AVG(CASE WHEN own_n <= 1 OR GREATEST(a, b) = 0 THEN 0.0 ELSE (b - a) / GREATEST(a, b) END) AS silhouette,
    COUNT(*) AS users
FROM per_user"""
)

# Stored column names of the four tables, for the per-column counts.
_TABLE_COLUMN_NAMES = {
    "sessions": (
        "session_id", "user_id", "trip_id", "session_start", "session_end", "flight_discount", "hotel_discount",
        "flight_discount_amount", "hotel_discount_amount", "flight_booked", "hotel_booked", "page_clicks",
        "cancellation",
    ),
    "users": (
        "user_id", "birthdate", "gender", "married", "has_children", "home_country", "home_city", "home_airport",
        "home_airport_lat", "home_airport_lon", "sign_up_date",
    ),
    "flights": (
        "trip_id", "seats", "return_flight_booked", "checked_bags", "destination_airport_lat",
        "destination_airport_lon", "base_fare_usd", "origin_airport", "destination", "destination_airport",
        "departure_time", "return_time", "trip_airline",
    ),
    "hotels": ("trip_id", "rooms", "hotel_per_room_usd", "hotel_name", "nights", "check_in_time", "check_out_time"),
}

TABLE_SUMMARY_SQL = (
    "WITH counts AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, COUNT({c}) AS non_null_count"
        f" FROM {t}"
        for t, cols in _TABLE_COLUMN_NAMES.items()
        for c in cols
    )
    + f"""
)
SELECT c.table_name, c.column_name, {_SPARK_TYPE.replace('data_type', 'i.data_type')} AS data_type,
    c.row_count, c.non_null_count
FROM counts c JOIN information_schema.columns i
    ON i.table_name = c.table_name AND i.column_name = c.column_name"""
)

_REFERENCE_EXTRA = {
    "table_summary": TABLE_SUMMARY_SQL,
    "kmeans_fixed_start": KMEANS_FIXED_START_SQL,
    "cluster_centers": CLUSTER_CENTERS_SQL,
    "cluster_sizes": CLUSTER_SIZES_SQL,
    "cluster_feature_means": CLUSTER_FEATURE_MEANS_SQL,
    "silhouette_exact": SILHOUETTE_EXACT_SQL,
}


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL, for every job whose result SQL states exactly."""
    return {
        "load_tables_checked": LOAD_TABLES_CHECKED_SQL,
        "table_columns": TABLE_COLUMNS_SQL,
        "table_column_lists": TABLE_COLUMN_LISTS_SQL,
        "sessions_since_cutoff": SESSIONS_SINCE_CUTOFF_SQL,
        "active_cohort": ACTIVE_COHORT_SQL,
        "cohort_sessions": COHORT_SESSIONS_SQL,
        "sessions_with_users": SESSIONS_WITH_USERS_SQL,
        "sessions_with_trips": SESSIONS_WITH_TRIPS_SQL,
        "cohort_detail": COHORT_DETAIL_SQL,
        "session_seconds": SESSION_SECONDS_SQL,
        "user_age": USER_AGE_SQL,
        "user_tenure": USER_TENURE_SQL,
        "user_indicators": USER_INDICATORS_SQL,
        "session_stats": SESSION_STATS_SQL,
        "flight_stats": FLIGHT_STATS_SQL,
        "hotel_stats": HOTEL_STATS_SQL,
        "user_demographics": USER_DEMOGRAPHICS_SQL,
        "discount_proportions": DISCOUNT_PROPORTIONS_SQL,
        "discount_savings": DISCOUNT_SAVINGS_SQL,
        "savings_per_km": SAVINGS_PER_KM_SQL,
        "mean_session_time": MEAN_SESSION_TIME_SQL,
        "bargain_index": BARGAIN_INDEX_SQL,
        "user_profile": USER_PROFILE_SQL,
        "flag_checked_bag": FLAG_CHECKED_BAG_SQL,
        "flag_hotel_meal": FLAG_HOTEL_MEAL_SQL,
        "flag_cancellation": FLAG_CANCELLATION_SQL,
        "flag_discounts": FLAG_DISCOUNTS_SQL,
        "flag_hotel_night": FLAG_HOTEL_NIGHT_SQL,
        "segment_flags": SEGMENT_FLAGS_SQL,
        "multi_flag_users": MULTI_FLAG_USERS_SQL,
        "flag_overlap_counts": FLAG_OVERLAP_COUNTS_SQL,
        "segment_totals": SEGMENT_TOTALS_SQL,
        "rule_segmentation": RULE_SEGMENTATION_SQL,
        "segment_counts": SEGMENT_COUNTS_SQL,
        "segment_distribution": SEGMENT_DISTRIBUTION_SQL,
        "segmentation_preview": SEGMENTATION_PREVIEW_SQL,
        "segmentation_csv_roundtrip": RULE_SEGMENTATION_SQL,
        "route_distance_planar": ROUTE_DISTANCE_PLANAR_SQL,
        "route_distance_great_circle": ROUTE_DISTANCE_GREAT_CIRCLE_SQL,
        "route_distance_equatorial": ROUTE_DISTANCE_EQUATORIAL_SQL,
        "route_distance_oblate_scaled": ROUTE_DISTANCE_OBLATE_SCALED_SQL,
        "distance_sql_functions": DISTANCE_SQL_FUNCTIONS_SQL,
        "cluster_features": CLUSTER_FEATURES_SQL,
        "feature_imputation": FEATURE_IMPUTATION_SQL,
        "feature_standardization": FEATURE_STANDARDIZATION_SQL,
        "feature_histograms": FEATURE_HISTOGRAMS_SQL,
        "feature_pair_density": FEATURE_PAIR_DENSITY_SQL,
        "segment_feature_means": SEGMENT_FEATURE_MEANS_SQL,
        "sessions_stream_ingest": "SELECT * FROM sessions",
        "session_length_stream": SESSION_LENGTH_STREAM_SQL,
        "active_cohort_stream": ACTIVE_COHORT_SQL,
        "segment_flags_stream": SEGMENT_FLAGS_SQL,
        "rule_segmentation_stream": RULE_SEGMENTATION_SQL,
        **_REFERENCE_EXTRA,
    }
