"""Bursts of repeated landings found while events arrive.

Events arrive in landing order. A burst is appended once, when nothing of its
vehicle has landed for longer than the pause. Bursts still open are kept in a
committed layer with one row per sale id, so what is held grows with the open
bursts, not with all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.operators.bursts import landing_slots, paused, slot_bursts, slot_of
from velora.sources.layers import LayerWriter, current_version, read_layer
from velora.sources.workspace import path_exists


class BurstSink:
    """``foreachBatch`` sink: ``closed/epoch=<id>/`` holds finished bursts, ``open/`` the landings of the others."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._open = LayerWriter(f"{self.root}/open")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        commit = current_version(spark, self._open.root)
        if commit is not None and commit["epoch"] >= epoch:
            return
        slots = landing_slots(batch)
        if commit is not None:
            slots = slots.unionByName(read_layer(spark, self._open.root))
        slots = slots.persist()
        bursts = slot_bursts(slots, fewest=1).persist()
        try:
            ended = paused(F.col("burst_end"), F.lit(slots.agg(F.max("last")).first()[0]))
            bursts.where(ended & (F.col("landed_rows") > 1)).write.mode("overwrite").parquet(
                f"{self.root}/closed/epoch={epoch:012d}"
            )
            # a vehicle's open burst is its last one; it goes on as if it all lay in its latest slot
            still_open = bursts.where(~ended).select("vin_number", "burst_start", "burst_end")
            held = (
                slots.join(still_open, "vin_number")
                .where(F.col("last") >= F.col("burst_start"))
                .groupBy("vin_number", slot_of("burst_end").alias("slot"), "sale_id")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("landings").alias("landings"))
            )
            self._open.write(held, epoch=epoch)
        finally:
            bursts.unpersist()
            slots.unpersist()

    def bursts(self, spark: SparkSession) -> DataFrame | None:
        """All bursts, as if the input ended now; None before the first events."""
        held = read_layer(spark, self._open.root)
        if held is None:
            return None
        closing = slot_bursts(held)
        closed = f"{self.root}/closed"
        if not path_exists(spark, closed):
            return closing
        return spark.read.schema(closing.schema).parquet(closed).select(closing.columns).union(closing)


def start_burst_stream(events: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Follow a stream of landed events in landing order; returns ``(query, sink)``."""
    sink = BurstSink(root)
    writer = events.select("vin_number", "ingest_time", "sale_id").writeStream.foreachBatch(sink)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), sink
