"""Reference SQL (DuckDB dialect) for the jobs in :mod:`rewardseg.plans.programme`."""

from __future__ import annotations

from itertools import product

from rewardseg.functions.statistics import PRIORITY
from rewardseg.plans.reference_sql import (
    CLUSTER_FEATURES_SQL,
    KMEANS_FIXED_START_SQL,
    RULE_SEGMENTATION_SQL,
    SEGMENT_FLAGS_SQL,
    USER_DEMOGRAPHICS_SQL,
)

CUSTOMER_SEGMENTS_SQL = f"""SELECT f.*, assigned_segment, c.* EXCLUDE (user_id), cluster
FROM ({SEGMENT_FLAGS_SQL}) f
JOIN ({RULE_SEGMENTATION_SQL}) r USING (user_id)
JOIN ({CLUSTER_FEATURES_SQL}) c USING (user_id)
JOIN ({KMEANS_FIXED_START_SQL}) k USING (user_id)
ORDER BY user_id"""


def _segments_on(date: str) -> str:
    seen = f"WITH sessions AS (SELECT * FROM main.sessions WHERE session_start < TIMESTAMP '{date} 00:00:00'),\n"
    return f"SELECT DATE '{date}' AS snapshot_date, * FROM ({RULE_SEGMENTATION_SQL.replace('WITH ', seen, 1)})"


_DATES = [f"2023-{month:02}-01" for month in range(2, 9)]

SEGMENT_HISTORY_SQL = f"""WITH history AS ({' UNION ALL '.join(map(_segments_on, _DATES))})
SELECT h.snapshot_date, h.user_id, h.assigned_segment, p.assigned_segment AS previous_segment
FROM history h LEFT JOIN history p
    ON p.user_id = h.user_id AND p.snapshot_date = h.snapshot_date - INTERVAL 1 MONTH"""

BOOKING_LEDGER_SQL = """WITH stays AS (
    SELECT trip_id, SUM(hotel_per_room_usd * rooms * nights) FILTER (WHERE nights >= 1) AS usd
    FROM (SELECT DISTINCT * FROM hotels) GROUP BY trip_id
),
fares AS (SELECT DISTINCT trip_id, destination_airport, base_fare_usd FROM flights),
booked AS (
    SELECT DISTINCT session_id, user_id, trip_id, session_start, flight_discount_amount, hotel_discount_amount
    FROM sessions
    WHERE NOT cancellation
        AND (trip_id IN (SELECT trip_id FROM flights) OR trip_id IN (SELECT trip_id FROM hotels))
)
SELECT b.session_id, b.user_id, b.trip_id, b.session_start AS booked_at,
    (SELECT MIN(session_start) FROM sessions c WHERE c.trip_id = b.trip_id AND c.cancellation) AS cancelled_at,
    f.destination_airport,
    CAST(f.base_fare_usd * (1 - COALESCE(b.flight_discount_amount, 0)) AS DOUBLE) AS flight_usd,
    CAST(s.usd * (1 - COALESCE(b.hotel_discount_amount, 0)) AS DOUBLE) AS hotel_usd
FROM booked b LEFT JOIN fares f ON b.trip_id = f.trip_id LEFT JOIN stays s ON b.trip_id = s.trip_id"""

SEGMENT_REVENUE_SQL = f"""WITH segments AS ({RULE_SEGMENTATION_SQL}),
ledger AS ({BOOKING_LEDGER_SQL}),
named AS (
    SELECT * FROM (VALUES (1, 'free_checked_bag_segment'), (2, 'free_hotel_meal_segment'),
        (3, 'no_cancellation_fees_segment'), (4, 'exclusive_discounts_segment'),
        (5, 'one_night_hotel_free_with_flight_segment')) n(rank, assigned_segment)
)
SELECT n.rank, n.assigned_segment, COUNT(DISTINCT s.user_id) AS users, COUNT(l.session_id) AS bookings,
    COUNT(l.cancelled_at) AS cancelled_bookings,
    COALESCE(SUM(l.flight_usd) FILTER (WHERE l.cancelled_at IS NULL), 0) AS flight_revenue_usd,
    COALESCE(SUM(l.hotel_usd) FILTER (WHERE l.cancelled_at IS NULL), 0) AS hotel_revenue_usd
FROM named n
LEFT JOIN segments s ON s.assigned_segment = n.assigned_segment
LEFT JOIN ledger l ON l.user_id = s.user_id AND l.booked_at >= TIMESTAMP '2023-01-04 00:00:00'
GROUP BY ALL ORDER BY n.rank"""


SEGMENT_DEMOGRAPHICS_SQL = f"""WITH people AS (
    SELECT assigned_segment, CAST(FLOOR(age / 10) * 10 AS INT)::VARCHAR AS age_band,
        CAST(FLOOR(sign_up_since_months / 12) AS INT)::VARCHAR AS member_years, UPPER(TRIM(gender, ' ')) AS gender,
        married::BOOLEAN::VARCHAR AS married, has_children::BOOLEAN::VARCHAR AS has_children,
        TRIM(home_country, ' ') AS home_country
    FROM ({RULE_SEGMENTATION_SQL}) JOIN ({USER_DEMOGRAPHICS_SQL}) USING (user_id)
),
pairs AS ({' UNION ALL '.join(
    f"SELECT '{name}' AS attribute, COALESCE(NULLIF({name}, ''), 'unknown') AS value, assigned_segment FROM people"
    for name in ("age_band", "member_years", "gender", "married", "has_children", "home_country"))})
SELECT p.attribute, p.value, assigned_segment, COUNT(*) AS users, COUNT(*) / segment.n AS share,
    share / (everyone.n / (SELECT COUNT(*) FROM people)) AS lift
FROM pairs p JOIN (SELECT assigned_segment, COUNT(*) AS n FROM people GROUP BY ALL) segment USING (assigned_segment)
JOIN (SELECT attribute, value, COUNT(*) AS n FROM pairs GROUP BY ALL) everyone USING (attribute, value)
GROUP BY p.attribute, p.value, assigned_segment, segment.n, everyone.n"""

DESTINATION_OFFERS_SQL = """WITH flown AS (
    SELECT DISTINCT user_id, destination_airport FROM sessions JOIN flights USING (trip_id)
    WHERE NOT cancellation AND user_id IS NOT NULL AND destination_airport IS NOT NULL
        AND trip_id NOT IN (SELECT trip_id FROM sessions WHERE cancellation AND trip_id IS NOT NULL)
),
n AS (SELECT destination_airport AS d, COUNT(*) AS n FROM flown GROUP BY ALL),
both_flown AS (
    SELECT a.destination_airport AS d, b.destination_airport AS e, COUNT(*) AS n
    FROM flown a JOIN flown b USING (user_id) GROUP BY ALL
),
fit AS (SELECT d, e, b.n / SQRT(x.n::DOUBLE * y.n) AS fit FROM both_flown b JOIN n x USING (d) JOIN n y ON y.d = e),
active AS (
    SELECT user_id FROM sessions WHERE user_id IS NOT NULL AND session_start >= TIMESTAMP '2023-01-04 00:00:00'
    GROUP BY user_id HAVING COUNT(*) > 7
),
scores AS (
    SELECT user_id, d AS destination_airport, ROUND(SUM(fit), 9) AS score
    FROM active JOIN flown USING (user_id) JOIN fit ON e = destination_airport
    WHERE (user_id, d) NOT IN (SELECT (user_id, destination_airport) FROM flown)
        AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = active.user_id AND u.home_airport = d)
    GROUP BY ALL
)
SELECT user_id, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, destination_airport) AS rank, destination_airport, score
FROM scores WHERE score > 0 QUALIFY rank <= 3"""


def _segments_with(since: str, minimum: int, threshold: str) -> str:
    sql = RULE_SEGMENTATION_SQL
    for standard, other in (("2023-01-04", since), (">= 8", f">= {minimum}"), ("> 0.0001", f"> {threshold}")):
        sql = sql.replace(standard, other)
    return f"SELECT DATE '{since}' AS since, {minimum} AS min_sessions, {threshold}::DECIMAL(5, 4) AS threshold, * FROM ({sql})"


_SETTINGS = list(product(("2022-10-04", "2023-01-04", "2023-04-04"), (5, 8, 12), ("0.0001", "0.001", "0.01")))

SEGMENTATION_SENSITIVITY_SQL = f"""WITH found AS ({' UNION ALL '.join(_segments_with(*setting) for setting in _SETTINGS)}),
standard AS (SELECT user_id, assigned_segment AS usual FROM found WHERE since = DATE '2023-01-04' AND min_sessions = 8 AND threshold = 0.0001),
settings AS (SELECT * FROM (VALUES {', '.join(f"(DATE '{a}', {b}, {c}::DECIMAL(5, 4))" for a, b, c in _SETTINGS)}) v(since, min_sessions, threshold)),
names AS (SELECT UNNEST({list(PRIORITY)}) AS assigned_segment)
SELECT since, min_sessions, threshold, assigned_segment, COUNT(user_id) AS users, COUNT(*) FILTER (WHERE assigned_segment = usual) AS unchanged
FROM settings CROSS JOIN names LEFT JOIN found USING (since, min_sessions, threshold, assigned_segment) LEFT JOIN standard USING (user_id)
GROUP BY ALL"""


def _check(table: str, check: str, failing: str) -> str:
    return f"SELECT '{table}' AS table_name, '{check}' AS check_name, ({failing}) AS failed_rows, (SELECT COUNT(*) FROM {table}) AS total_rows"


def _where(table: str, check: str, condition: str) -> str:
    return _check(table, check, f"SELECT COUNT(*) FROM {table} WHERE {condition}")


_NO_TRIP = "trip_id NOT IN (SELECT trip_id FROM sessions WHERE trip_id IS NOT NULL)"

RAW_DATA_AUDIT_SQL = "\nUNION ALL\n".join([
    _check("sessions", "repeated_session", "SELECT COUNT(*) - COUNT(DISTINCT session_id) FROM sessions"),
    _where("sessions", "missing_user", "user_id IS NULL"),
    _where("sessions", "unknown_user", "user_id NOT IN (SELECT user_id FROM users)"),
    _where("sessions", "unknown_trip", "trip_id NOT IN (SELECT trip_id FROM flights UNION SELECT trip_id FROM hotels)"),
    _where("sessions", "negative_length", "session_end < session_start"),
    _where(
        "sessions",
        "discount_mismatch",
        "flight_discount <> (flight_discount_amount IS NOT NULL) OR hotel_discount <> (hotel_discount_amount IS NOT NULL)",
    ),
    _where("users", "missing_position", "home_airport_lat IS NULL OR home_airport_lon IS NULL"),
    _check("flights", "repeated_trip", "SELECT COUNT(*) - COUNT(DISTINCT trip_id) FROM flights"),
    _where("flights", "unused_trip", _NO_TRIP),
    _where("flights", "missing_position", "destination_airport_lat IS NULL OR destination_airport_lon IS NULL"),
    _where("flights", "missing_fare", "base_fare_usd IS NULL"),
    _check("hotels", "repeated_trip", "SELECT COUNT(*) - COUNT(DISTINCT trip_id) FROM hotels"),
    _where("hotels", "unused_trip", _NO_TRIP),
    _where("hotels", "invalid_nights", "nights < 1"),
])


def programme_queries() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {
        "customer_segments": CUSTOMER_SEGMENTS_SQL,
        "segment_history": SEGMENT_HISTORY_SQL,
        "booking_ledger": BOOKING_LEDGER_SQL,
        "segment_revenue": SEGMENT_REVENUE_SQL,
        "raw_data_audit": RAW_DATA_AUDIT_SQL,
        "segment_demographics": SEGMENT_DEMOGRAPHICS_SQL,
        "destination_offers": DESTINATION_OFFERS_SQL,
        "segmentation_sensitivity": SEGMENTATION_SENSITIVITY_SQL,
    }
