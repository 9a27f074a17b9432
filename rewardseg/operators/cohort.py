"""Active cohort selection and the joins that build cohort detail rows.

Plan shape (and why): the cohort is a per-user count over two pruned columns of
``sessions`` with partial aggregation, so even a user holding a third of all
sessions costs one small pre-aggregated row per task. Detail rows then take

1. the sessions since the cutoff, joined to one row per cohort user with the
   ``users`` columns. Users with very many sessions are dealt to several tasks
   (see :func:`join_users`); adaptive execution turns the join into a broadcast
   when the measured size of a side is small;
2. only the sessions *with* a trip through the ``trip_id`` joins to ``flights``
   and ``hotels`` (one exchange, both joins on the same key). Most sessions
   have no trip, and a NULL key would send them all to a single reducer that
   can never match; they bypass the exchange and are unioned back with NULL
   trip columns. Copied flights and hotels rows are merged into weighted rows
   before the join and repeated after it (see :func:`attach_trips`).

Outer joins keep every session; repeated trip rows multiply it, as the metrics
expect.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rewardseg.settings import DEFAULT_MIN_SESSIONS, DEFAULT_SINCE, as_date
from rewardseg.sources.tables import Tables


def sessions_since(sessions: DataFrame, since: str | dt.date = DEFAULT_SINCE) -> DataFrame:
    """Sessions starting at or after midnight of ``since``; rows and copies unchanged.

    The comparison is against a constant, so it is pushed into the Parquet scan.
    """
    return sessions.where(F.col("session_start") >= cutoff(since))


def cutoff(since: str | dt.date) -> Column:
    """Midnight at the start of ``since`` as a TIMESTAMP_NTZ constant (no time zone)."""
    return F.to_timestamp_ntz(F.lit(as_date(since).isoformat()))


def active_cohort(
    sessions: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
) -> DataFrame:
    """Users with at least ``min_sessions`` sessions rows since the cutoff.

    Returns ``user_id, session_count``, one row per user. Copies of a session
    count; a NULL user is never a member; users without a ``users`` row count.
    """
    return (
        sessions_since(sessions.select("user_id", "session_start"), since)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("session_count"))
        .where(F.col("session_count") >= min_sessions)
    )


# A user's sessions are dealt to one task for each PIECE_SESSIONS of them. Only the
# HOT_USERS largest users are cut up, so that each task can hold their list.
PIECE_SESSIONS = 10_000
MAX_PIECES = 4096
HOT_USERS = 1000


def join_users(sessions: DataFrame, per_user: DataFrame) -> DataFrame:
    """Inner join of ``sessions`` to a table with one row per user and its ``session_count``.

    Output: sessions columns, then those of ``per_user`` but ``user_id`` and
    ``session_count``.

    A join by user alone sends all sessions of a user to one task, and adaptive
    execution can't split it where the other side is an aggregation. So the
    join key has a second part, the piece: a large user's row is repeated for
    every piece, and each of its sessions picks one by its id. All other users
    have a single piece, and their rows stay single.
    """
    pieces = F.least(F.ceil(F.col("session_count") / PIECE_SESSIONS), F.lit(MAX_PIECES)).cast("int")
    columns = [c for c in per_user.columns if c not in ("user_id", "session_count")]
    repeated = per_user.select("user_id", *columns, F.explode(F.sequence(F.lit(0), pieces - 1)).alias("__piece"))
    hot = per_user.select("user_id", pieces.alias("__pieces")).where("__pieces > 1")
    hot = hot.orderBy(F.desc("__pieces"), "user_id").limit(HOT_USERS)
    own = F.coalesce(F.pmod(F.xxhash64("session_id"), F.col("__pieces")), F.lit(0)).cast("int")
    dealt = sessions.where("user_id IS NOT NULL").join(F.broadcast(hot), "user_id", "left")
    dealt = dealt.select(*sessions.columns, own.alias("__piece"))
    return dealt.join(repeated, ["user_id", "__piece"]).select(*sessions.columns, *columns)


def restrict_to_cohort(sessions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows of ``sessions`` whose user is in ``cohort`` (columns unchanged)."""
    return join_users(sessions, cohort.select("user_id", "session_count"))


def cohort_sessions(
    sessions: DataFrame,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
) -> DataFrame:
    """Every session of an active cohort user, whatever its date."""
    return restrict_to_cohort(sessions, active_cohort(sessions, since, min_sessions))


def left_join_non_null(left: DataFrame, right: DataFrame, key: str, key_nullable: bool = True) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, output in left-then-right column order.

    Rows whose key is NULL can never match. They bypass the exchange and get
    NULL right columns, instead of all hashing to one reducer -- which matters
    when NULL keys are a large share of the rows. A caller whose ``left`` can
    hold no NULL key (say, after a semi-join on it) passes
    ``key_nullable=False`` and the plan has no second branch.
    """
    right_cols = [c for c in right.columns if c != key]
    if not key_nullable:
        return left.join(right, on=key, how="left").select(*left.columns, *right_cols)
    matched = left.where(F.col(key).isNotNull()).join(right, on=key, how="left").select(*left.columns, *right_cols)
    empty = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    return matched.unionByName(left.where(F.col(key).isNull()).select(*left.columns, *empty))


def attach_users(sessions: DataFrame, users: DataFrame, user_nullable: bool = True) -> DataFrame:
    """Left join on ``user_id``: sessions columns, then users columns but ``user_id``.

    Sessions of NULL or unknown users keep NULL user columns; NULL users skip
    the exchange (see :func:`left_join_non_null`). ``user_nullable=False``
    states that ``sessions`` has no NULL ``user_id``.
    """
    return left_join_non_null(sessions, users, "user_id", user_nullable)


def collapse_copies(df: DataFrame, weight: str) -> DataFrame:
    """Identical rows merged into one, with their number in ``weight``.

    Partial aggregation merges copies inside each task before the shuffle, so
    even a key whose copies make up a third of the table reaches the next
    join as a single row.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(weight))


# Column of weighted detail rows: how many identical detail rows a row stands for.
COPIES = "__copies"
FLIGHT_COPIES = "__flight_copies"
HOTEL_COPIES = "__hotel_copies"


def collapsed_trip_sides(flights: DataFrame, hotels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flights and hotels with identical rows merged, each carrying its number of copies.

    The input :func:`attach_trips` joins to; a long-running job (a stream) can
    build it once and pass it with ``collapsed=True``.
    """
    return collapse_copies(flights, FLIGHT_COPIES), collapse_copies(hotels, HOTEL_COPIES)


def attach_trips(
    sessions: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    collapsed: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Left joins on ``trip_id`` to flights and, independently, to hotels.

    Output: input columns, then flights columns but ``trip_id``, then hotels
    columns but ``trip_id``. A session yields one row per combination of its
    trip's flights rows and hotels rows (at least one), copies included.

    Plan: identical flights (hotels) rows are first merged into one weighted
    row, the joins run on the merged rows, and each joined row is then
    repeated by the product of its weights (see :func:`repeated`). The result
    is the same row for row, but a trip with a mass of copied rows is no
    longer a hot key on the build side of the join (which adaptive execution
    cannot split for a left outer join). Sessions without a trip skip the exchange (see module notes)
    and get NULL trip columns. With ``collapsed`` the two sides are already
    the output of :func:`collapsed_trip_sides`.

    With ``weight`` the rows are not repeated: each joined row carries the
    number of times it stands for in a column of that name (1 for sessions
    without a trip). Additive statistics weighted by it equal those of the
    repeated rows, and a trip whose copies are a large share of the table
    then never has its rows produced by one task.
    """
    if not collapsed:
        flights, hotels = collapsed_trip_sides(flights, hotels)
    flight_cols = [c for c in flights.columns if c not in ("trip_id", FLIGHT_COPIES)]
    hotel_cols = [c for c in hotels.columns if c not in ("trip_id", HOTEL_COPIES)]
    out_cols = [*sessions.columns, *flight_cols, *hotel_cols]
    with_trip = sessions.where(F.col("trip_id").isNotNull())
    without_trip = sessions.where(F.col("trip_id").isNull())
    copies = (F.coalesce(F.col(FLIGHT_COPIES), F.lit(1)) * F.coalesce(F.col(HOTEL_COPIES), F.lit(1))).cast("bigint")
    empty_trip = [F.lit(None).cast(flights.schema[c].dataType).alias(c) for c in flight_cols] + [
        F.lit(None).cast(hotels.schema[c].dataType).alias(c) for c in hotel_cols
    ]

    both = with_trip.join(flights, on="trip_id", how="left").join(hotels, on="trip_id", how="left")
    joined = both.select(*out_cols, copies.alias(weight or COPIES))
    if weight is not None:
        single = F.lit(1).cast("bigint").alias(weight)
        return joined.unionByName(without_trip.select(*sessions.columns, *empty_trip, single))
    # Trips with more than REPEATED_AT_ONCE copies have many on one side at least. There are
    # few or none of them, so this second join costs little.
    many = F.lit(REPEATED_AT_ONCE**0.5)
    heavy = flights.where(F.col(FLIGHT_COPIES) > many).select("trip_id")
    heavy = heavy.union(hotels.where(F.col(HOTEL_COPIES) > many).select("trip_id")).distinct()
    heavy = heavy.join(flights, "trip_id", "left").join(hotels, "trip_id", "left").where(copies > REPEATED_AT_ONCE)
    rows = repeated(joined, with_trip.join(heavy, "trip_id").select(*out_cols, copies.alias(COPIES)), COPIES)
    return rows.unionByName(without_trip.select(*sessions.columns, *empty_trip))


# A task repeats a row so many times at most; more copies are dealt to further tasks.
REPEATED_AT_ONCE = 10_000


def repeated(rows: DataFrame, heavy: DataFrame, copies: str) -> DataFrame:
    """``rows`` repeated by their number of copies.

    ``heavy`` holds those with more than ``REPEATED_AT_ONCE`` copies. Their
    number is cut into pieces of that size, which are shuffled before any row
    is repeated.
    """
    columns = [c for c in rows.columns if c != copies]
    number, most = F.col(copies), F.lit(REPEATED_AT_ONCE)
    few = rows.where(number <= most)
    pieces = F.sequence(F.lit(0).cast("bigint"), F.ceil(number / most) - 1)
    many = heavy.select("*", F.explode(pieces).alias("__piece"))
    many = many.withColumn(copies, F.least(most, number - F.col("__piece") * most)).repartition("__piece", *columns)
    both = few.unionByName(many.drop("__piece"))
    return both.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), number)).alias("__copy")).select(*columns)


def cohort_detail(
    tables: Tables,
    since: str | dt.date = DEFAULT_SINCE,
    min_sessions: int = DEFAULT_MIN_SESSIONS,
    cohort: DataFrame | None = None,
    flight_columns: tuple[str, ...] | None = None,
    hotel_columns: tuple[str, ...] | None = None,
    user_columns: tuple[str, ...] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Every cohort session since the cutoff with its user, flight and hotel columns.

    ``cohort`` defaults to :func:`active_cohort` of the same sessions; another
    one needs its columns.

    Callers that aggregate may name the users, flights and hotels columns they
    use; the others are then never read or shuffled. The rows per session stay the same, so
    counts and sums over detail rows do not change (rows that differ only in
    unread columns are merged into one weighted row and repeated after the
    join, see :func:`attach_trips`). With ``weight`` they are not repeated but
    carry their number of repetitions in that column.
    """
    if cohort is None:
        cohort = active_cohort(tables.sessions, since, min_sessions)
    flights = tables.flights if flight_columns is None else tables.flights.select("trip_id", *flight_columns)
    hotels = tables.hotels if hotel_columns is None else tables.hotels.select("trip_id", *hotel_columns)
    users = tables.users if user_columns is None else tables.users.select("user_id", *user_columns)
    per_user = cohort.select("user_id", "session_count").join(users, "user_id", "left")
    members = join_users(sessions_since(tables.sessions, since), per_user)
    return attach_trips(members, flights, hotels, weight=weight)


def sessions_with_trips(tables: Tables) -> DataFrame:
    """All sessions with their flights and hotels rows (see :func:`attach_trips`)."""
    return attach_trips(tables.sessions, tables.flights, tables.hotels)


def sessions_with_users(tables: Tables) -> DataFrame:
    """All sessions with their user's attributes (see :func:`attach_users`)."""
    return attach_users(tables.sessions, tables.users)
