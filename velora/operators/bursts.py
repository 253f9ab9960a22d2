"""Bursts in which the same vehicle landed again and again.

Two landings of a vehicle belong together when at most half an hour lies
between them. All landings within one half-hour slot do so in any case, so
events are first summed per slot. Only the slots are put in order, and a
vehicle that holds a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.functions.rules import non_blank

PAUSE_SECONDS = 1800


def slot_of(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / PAUSE_SECONDS)


def paused(earlier: Column, later: Column) -> Column:
    """More than the pause lies between two times."""
    return F.unix_micros(later) - F.unix_micros(earlier) > PAUSE_SECONDS * 1_000_000


def landing_slots(events: DataFrame) -> DataFrame:
    """Landings per vehicle, half-hour slot and sale id: their number, first and last time."""
    return (
        events.where(non_blank("vin_number"))
        .groupBy("vin_number", slot_of("ingest_time").alias("slot"), "sale_id")
        .agg(
            F.min("ingest_time").alias("first"), F.max("ingest_time").alias("last"), F.count(F.lit(1)).alias("landings")
        )
    )


def slot_bursts(slots: DataFrame, fewest: int = 2) -> DataFrame:
    """Bursts of at least ``fewest`` landings, from the rows of ``landing_slots``."""
    order = Window.partitionBy("vin_number").orderBy("slot")
    before, after = F.lag("last").over(order), F.lead("first").over(order)
    placed = (
        slots.groupBy("vin_number", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("landings").alias("landings"))
        .withColumn("opens", before.isNull() | paused(before, F.col("first")))
        .withColumn("closes", after.isNull() | paused(F.col("last"), after))
        .withColumn("burst_start", F.last(F.when(F.col("opens"), F.col("first")), ignorenulls=True).over(order))
        # most vehicles land alone: they go before the sale ids are joined
        .where(~(F.col("opens") & F.col("closes") & (F.col("landings") < fewest)))
        .select("vin_number", "slot", "burst_start")
    )
    return (
        slots.join(placed, ["vin_number", "slot"])
        .groupBy("vin_number", "burst_start")
        .agg(
            F.max("last").alias("burst_end"),
            F.sum("landings").alias("landed_rows"),
            F.count_distinct("sale_id").alias("distinct_sale_ids"),
        )
    )


def resend_bursts(events: DataFrame) -> DataFrame:
    """Every burst of two or more landings, with its first and last time, rows and distinct sale ids."""
    return slot_bursts(landing_slots(events))
