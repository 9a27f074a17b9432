"""New destinations that fit a user's past flights, from what other users have flown to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardseg.settings import materialize
from rewardseg.sources.tables import Tables

OFFERS = 3
# Similarities that a task adds up for its users, at most about so many.
TASK_SIMILARITIES = 1 << 20
# Each executor holds so many pairs of destinations at most, some 50 MB.
BROADCAST_PAIRS = 1 << 19


def flown_destinations(tables: Tables) -> DataFrame:
    """``user_id`` and ``destination_airport``, once for each destination a user has flown to.

    A trip that any session cancels wasn't flown. Trips are saved before sessions
    join them, so that Spark can split a trip that very many sessions name.
    """
    with_trip = tables.sessions.where("trip_id IS NOT NULL")
    trips = tables.flights.select("trip_id", "destination_airport").where("destination_airport IS NOT NULL").distinct()
    kept = materialize(trips.join(with_trip.where("cancellation"), "trip_id", "left_anti"), "flown-trips")
    booked = with_trip.where("NOT cancellation AND user_id IS NOT NULL").select("user_id", "trip_id")
    return booked.join(kept, "trip_id").select("user_id", "destination_airport").distinct()


def destination_similarity(flown: DataFrame) -> DataFrame:
    """Cosine similarity of destinations by the users who have flown to both.

    A row for each ordered pair with a common user, equal ones included. Pairs
    are counted within tasks first, so the table of destinations by
    destinations is all that is shuffled, whatever the number of users.
    """
    visits = flown.groupBy("user_id").agg(F.collect_set("destination_airport").alias("all"))
    pairs = visits.select("all", F.explode("all").alias("visited")).select("visited", F.explode("all").alias("destination_airport"))
    both = materialize(pairs.groupBy("visited", "destination_airport").agg(F.count(F.lit(1)).alias("n")), "destination-pairs")
    alone = both.where("visited = destination_airport")
    sized = both.join(alone.select("visited", F.col("n").alias("n_visited")), "visited")
    sized = sized.join(alone.select("destination_airport", F.col("n").alias("n_destination")), "destination_airport")
    fit = F.col("n") / F.sqrt(F.col("n_visited").cast("double") * F.col("n_destination"))
    return sized.select("visited", "destination_airport", fit.alias("similarity"))


def destination_offers(tables: Tables, cohort: DataFrame, offers: int = OFFERS) -> DataFrame:
    """For each cohort user, the ``offers`` new destinations with the highest scores.

    A destination's score is the sum of its similarities to all that the user
    has flown to. Those themselves and the home airport are left out; users who
    have flown nowhere get no rows. A user's destinations are in one task, which
    scores and ranks all others, so scores aren't shuffled. For that, every
    executor gets the similarities, which grow with the destinations but not
    with the users; only if there are too many pairs does Spark choose the join.
    """
    flown = materialize(flown_destinations(tables), "flown-destinations")
    similar = materialize(destination_similarity(flown), "destination-similarity")
    members = cohort.select("user_id").join(tables.users.select("user_id", "home_airport"), "user_id", "left")
    visited = materialize(members.join(flown.withColumnRenamed("destination_airport", "visited"), "user_id"), "visited-destinations")
    pairs, destinations = similar.agg(F.count(F.lit(1)), F.count_distinct("visited")).first()
    tasks = 1 + visited.count() * destinations // TASK_SIMILARITIES
    if pairs <= BROADCAST_PAIRS:
        similar = F.broadcast(similar)
    visited = visited.repartition(tasks, "user_id")
    scores = visited.join(similar, "visited").groupBy("user_id", "home_airport", "destination_airport").agg(
        F.round(F.sum("similarity"), 9).alias("score"),
        # A destination meets itself exactly if the user has flown there.
        F.bool_or(F.col("visited") == F.col("destination_airport")).alias("known"),
    )
    new = scores.where("NOT known AND score > 0 AND NOT destination_airport <=> home_airport")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "destination_airport"))
    return new.select("user_id", rank.alias("rank"), "destination_airport", "score").where(F.col("rank") <= offers)
