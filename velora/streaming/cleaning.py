"""Continuous cleaning of landed sale events with Structured Streaming.

One streaming query does the whole job:

* each arriving row is classified by the first rule it fails (JVM-side
  expressions, before any shuffle);
* one streaming aggregate counts the rows of each outcome and keeps, per exact
  ``vin_number``, the first passing row to arrive: the earliest
  ``ingest_time``, then lowest ``batch_id``, ``source_file`` and ``sale_id``
  within a micro-batch. A vehicle is emitted by the micro-batch that first saw
  it and never retracted, across restarts too. Rows are aggregated before the
  shuffle, so a vehicle with many rows sends one row per input partition;
* a ``foreachBatch`` sink appends the kept rows and folds the micro-batch's
  counts into the running funnel and per-model totals. Every write is keyed by
  the micro-batch id, so a micro-batch replayed after a failure replaces its
  own output instead of adding to it.

State size grows with the number of distinct vehicles: on a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velora.functions.rules import EVENT_FIELDS, price_value
from velora.operators.cleaning import rule_failed
from velora.schemas import FUNNEL_COLUMNS, GOLD
from velora.sources.layers import LayerWriter, current_version, read_layer
from velora.sources.workspace import path_exists

KEPT_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("vin_number", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("sale_timestamp", T.StringType()),
        T.StructField("is_electric", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)
ARRIVAL_ORDER = ["ingest_time", "batch_id", "source_file", "sale_id"]


def classify(events: DataFrame) -> DataFrame:
    """Raw rows with ``reason`` (first failed rule, NULL when passing) and a numeric price."""
    return events.select(
        *[c for c in EVENT_FIELDS if c != "price"],
        price_value("price").alias("price"),
        "source_file",
        "batch_id",
        "ingest_time",
        rule_failed().alias("reason"),
    )


def first_arrivals_and_counts(classified: DataFrame) -> DataFrame:
    """Running aggregate per outcome, and per vehicle among the passing rows.

    Rows without a ``vehicle`` carry ``rows``, the number of rows with that
    ``reason`` so far. Rows with one carry the vehicle's first arrival in
    ``first``; ``is_new`` tells whether this micro-batch brought it.
    """
    vehicles = F.when(F.col("reason").isNull(), F.array(F.lit(None).cast("string"), F.col("vin_number")))
    return (
        classified.withColumn("vehicle", F.explode(F.coalesce(vehicles, F.array(F.lit(None).cast("string")))))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("reason", "vehicle")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min_by(F.struct(*KEPT_SCHEMA.names), F.struct(*ARRIVAL_ORDER)).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


class CleaningSink:
    """``foreachBatch`` sink writing kept rows, the running funnel and per-model totals.

    Layout under ``root``: ``silver/epoch=<id>/`` (kept rows of each
    micro-batch), ``funnel/`` and ``model_metrics/`` (committed layers whose
    commits record the last micro-batch folded in).
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._layers = {layer: LayerWriter(layer) for layer in (self.metrics, self.funnel)}

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def funnel(self) -> str:
        return f"{self.root}/funnel"

    @property
    def metrics(self) -> str:
        return f"{self.root}/model_metrics"

    def __call__(self, step: DataFrame, epoch: int) -> None:
        spark = step.sparkSession
        step = step.persist()
        try:
            kept = step.where("vehicle IS NOT NULL AND is_new").select("first.*")
            kept.write.mode("overwrite").parquet(f"{self.silver}/epoch={epoch:012d}")
            per_model = kept.groupBy("model_name").agg(
                F.sum("price").alias("total_revenue"), F.count(F.lit(1)).alias("cars_sold")
            )
            self._fold(spark, self.metrics, epoch, per_model, "model_name", F.sum)
            outcomes = step.where("vehicle IS NULL").select("reason", "rows")
            self._fold(spark, self.funnel, epoch, outcomes, "reason", F.max)
        finally:
            step.unpersist()

    def _fold(self, spark: SparkSession, root: str, epoch: int, delta: DataFrame, key: str, combine) -> None:
        """New totals = committed totals combined with this micro-batch's, committed once per epoch."""
        commit = current_version(spark, root)
        if commit is not None and commit.get("epoch", -1) >= epoch:
            return
        combined = delta if commit is None else read_layer(spark, root).unionByName(delta)
        totals = combined.groupBy(key).agg(*[combine(c).alias(c) for c in delta.columns if c != key])
        self._layers[root].write(totals.coalesce(1), epoch=epoch)

    def kept_rows(self, spark: SparkSession) -> DataFrame:
        """Every kept row written so far."""
        if not path_exists(spark, self.silver):
            return spark.createDataFrame([], KEPT_SCHEMA)
        return spark.read.schema(KEPT_SCHEMA).parquet(self.silver).select(*KEPT_SCHEMA.names)

    def funnel_counts(self, spark: SparkSession) -> DataFrame:
        """The running cleaning funnel (one row)."""
        outcomes = read_layer(spark, self.funnel)
        if outcomes is None:
            return spark.createDataFrame([(0, 0, 0, 0, 0)], ", ".join(f"{c} bigint" for c in FUNNEL_COLUMNS))

        def rows(condition: str):
            return F.coalesce(F.sum(F.when(F.expr(condition), F.col("rows"))), F.lit(0))

        kept = self.model_totals(spark).agg(F.coalesce(F.sum("cars_sold"), F.lit(0))).scalar()
        return outcomes.agg(
            rows("true").alias("input_count"),
            rows("reason = 'price'").alias("removed_by_price"),
            rows("reason = 'required_fields'").alias("removed_by_required_fields"),
            (rows("reason IS NULL") - kept).alias("removed_as_duplicates"),
            kept.alias("final_count"),
        )

    def model_totals(self, spark: SparkSession) -> DataFrame:
        """Running revenue and cars sold per model."""
        totals = read_layer(spark, self.metrics)
        if totals is None:
            return spark.createDataFrame([], GOLD)
        return totals.select("model_name", F.col("total_revenue").cast("double"), F.col("cars_sold").cast("long"))


def start_cleaning_stream(
    events: DataFrame,
    sink_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the continuous cleaning query over a streaming DataFrame of landed events.

    Returns ``(query, sink)``. With ``available_now`` the query processes what
    has landed and stops; otherwise it runs on ``processing_time`` triggers.
    """
    sink = CleaningSink(sink_root)
    writer = (
        first_arrivals_and_counts(classify(events))
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(), sink
