"""Vehicle ids compared with each other, and sets of vehicles kept as small summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velora.functions.rules import non_blank

#: Base-2 logarithm of the hashes that a summary holds at most; the error of an estimate falls with its root.
SKETCH_SIZE = 16
#: Events whose ids a task compares at most (about), so that its memory doesn't grow with the table.
EVENTS_PER_TASK = 100_000


def _without(position: str) -> Column:
    return F.expr(f"concat(left(vin_number, {position} - 1), substr(vin_number, {position} + 1))")


def similar_ids(events: DataFrame) -> DataFrame:
    """Pairs of vehicle ids that differ by one character inserted, deleted or replaced, with each one's rows.

    Every id is indexed by what is left of it without one of its characters. Two
    ids of one length differ by a replaced character if they leave the same at
    the same position; what an id leaves is also looked up among the ids. No
    other pairs are compared.
    """
    ids = events.where(non_blank("vin_number")).groupBy("vin_number").agg(F.count(F.lit(1)).alias("vin_rows"))
    tasks = 1 + events.count() // EVENTS_PER_TASK
    shortened = ids.withColumn("position", F.explode(F.sequence(F.lit(1), F.length("vin_number")))).withColumn(
        "rest", _without("position")
    )
    left = shortened.repartition(tasks, "position", "rest")
    other = ids.select(F.col("vin_number").alias("similar_vin"), F.col("vin_rows").alias("similar_rows"))
    replaced = left.join(
        left.withColumnsRenamed({"vin_number": "similar_vin", "vin_rows": "similar_rows"}), ["position", "rest"]
    ).where("vin_number < similar_vin")
    deleted = shortened.drop("position").repartition(tasks, "rest").distinct().join(other, F.col("rest") == F.col("similar_vin"))
    columns = ["vin_number", "similar_vin", "vin_rows", "similar_rows"]
    swapped = F.col("vin_number") > F.col("similar_vin")
    ordered = deleted.select(
        *[F.when(swapped, F.col(b)).otherwise(F.col(a)).alias(a) for a, b in zip(columns, ("similar_vin", "vin_number", "similar_rows", "vin_rows"))]
    )
    return replaced.select(columns).union(ordered)


def monthly_vehicle_sketches(passing: DataFrame) -> DataFrame:
    """One summary (theta sketch) of the set of vehicles per model and UTC month of landing.

    Summaries have a fixed largest size and can be merged, intersected and
    subtracted without the events.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingest_time") / 86_400).cast("int"))
    return passing.groupBy("model_name", F.trunc(day, "month").alias("month")).agg(
        F.theta_sketch_agg("vin_number", F.lit(SKETCH_SIZE)).alias("vehicles")
    )


def shared_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimated vehicles that each model's months share, two by two, from ``monthly_vehicle_sketches`` alone."""
    first = sketches.withColumnsRenamed({"month": "first_month", "vehicles": "first"})
    second = sketches.withColumnsRenamed({"month": "second_month", "vehicles": "second"})
    size = F.lit(SKETCH_SIZE)
    return first.join(second, "model_name").where("first_month < second_month").select(
        "model_name",
        "first_month",
        "second_month",
        F.theta_sketch_estimate(F.theta_intersection("first", "second")).cast("double").alias("in_both"),
        F.theta_sketch_estimate(F.theta_union("first", "second", size)).cast("double").alias("in_either"),
        F.theta_sketch_estimate(F.theta_difference("first", "second")).cast("double").alias("only_first"),
    )
