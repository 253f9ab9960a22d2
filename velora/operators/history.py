"""How vehicles' sale records changed while events kept landing.

Both operators take validated events (``cleaning.passing_rows``) with their
landing columns. Landing times count in UTC, whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.functions.rules import EVENT_FIELDS, sale_date

STATE = [c for c in EVENT_FIELDS if c != "vin_number"]


def version_history(passing: DataFrame) -> DataFrame:
    """Every state of each vehicle's sale record, with its number and period of validity.

    A vehicle's events are taken in landing order (``ingest_time``, then
    ``source_file``); one that differs from the event before it starts a version.
    ``valid_to`` is NULL for the latest version.

    Events are compared within the hour in which they landed. Only one summary
    an hour is ordered per vehicle, so a vehicle that holds a large share of all
    events is spread over many tasks.
    """
    hour = F.floor(F.unix_seconds("ingest_time") / 3600).alias("hour")
    keys = ["vin_number", "hour"]
    landing = Window.partitionBy(*keys).orderBy("ingest_time", "source_file")
    changes = (
        passing.select("vin_number", hour, "ingest_time", "source_file", F.struct(*STATE).alias("state"))
        .withColumn("before", F.lag("state").over(landing))
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("n", F.row_number().over(landing))
        .withColumn("next", F.lead("ingest_time").over(landing))
    )
    hours = changes.groupBy(*keys).agg(
        F.min_by("state", "n").alias("first_state"),
        F.max_by("state", "n").alias("last_state"),
        F.min_by("ingest_time", "n").alias("first_time"),
        F.min_by("next", "n").alias("second_time"),
        F.max("n").alias("changes"),
    )
    order = Window.partitionBy("vin_number").orderBy("hour")
    later = Window.partitionBy("vin_number").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    # an hour may open with the state in which the one before it ended
    placed = (
        hours.withColumn("carried", F.col("first_state").eqNullSafe(F.lag("last_state").over(order)).cast("int"))
        .withColumn("start", F.when(F.col("carried") == 0, F.col("first_time")).otherwise(F.col("second_time")))
        .select(
            *keys,
            "carried",
            (F.sum(F.col("changes") - F.col("carried")).over(order) - F.col("changes")).alias("offset"),
            F.last("start", ignorenulls=True).over(later).alias("next_hour"),
        )
    )
    return (
        changes.join(placed, keys)
        .where("n > carried")
        .select(
            "vin_number",
            (F.col("offset") + F.col("n")).cast("long").alias("version"),
            "state.*",
            F.col("ingest_time").alias("valid_from"),
            F.coalesce("next", "next_hour").alias("valid_to"),
        )
    )


def _rank(name: str) -> list[Column]:
    """Struct fields that sort a column ascending with NULLs last."""
    return [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]


def month_restatement(passing: DataFrame) -> DataFrame:
    """Revenue and cars sold per sale month and model: when the month closed, and now.

    At any time each vehicle counts with its lowest event landed so far. The
    lowest event of each vehicle and landing month is found by a partial
    aggregate; the rest of the work is on those few rows per vehicle.
    """
    landed = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("ingest_time") / 86_400).cast("int")), "month")
    lowest = passing.groupBy("vin_number", landed.alias("landed")).agg(
        F.min(F.struct(*[c for name in STATE for c in _rank(name)])).alias("kept")
    )
    order = Window.partitionBy("vin_number").orderBy("landed")
    kept = lowest.select(
        "landed", F.lead("landed").over(order).alias("until"), F.min("kept").over(order).alias("kept")
    ).select(
        "landed",
        "until",
        F.trunc(sale_date("kept.sale_timestamp"), "month").alias("sale_month"),
        "kept.model_name",
        "kept.price",
    )
    now = F.col("until").isNull()
    at_close = (F.col("landed") <= F.col("sale_month")) & (now | (F.col("sale_month") < F.col("until")))

    def revenue(counted: Column) -> Column:
        return F.sum(F.when(counted, F.col("price")).otherwise(F.lit(0.0)))

    return (
        kept.where(F.col("sale_month").isNotNull() & (now | at_close))
        .groupBy("sale_month", "model_name")
        .agg(
            revenue(at_close).alias("revenue_at_close"),
            F.count_if(at_close).alias("cars_at_close"),
            revenue(now).alias("revenue_now"),
            F.count_if(now).alias("cars_now"),
        )
    )
