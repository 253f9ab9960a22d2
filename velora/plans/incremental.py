"""Incremental maintenance of the cleaned-sales table.

Instead of rewriting the table from all landed events, newly cleaned events
are merged into it by vehicle id: for each vehicle the survivor among its
existing row and its new rows is chosen by the same deterministic order as
full cleaning, so merging is idempotent and order-independent. Replacing the
table is all-or-nothing (a committed layer version).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.functions.rules import EVENT_FIELDS, aggregatable, is_blank
from velora.operators.aggregates import model_metrics
from velora.operators.cleaning import clean_events, first_per_key, passing_rows
from velora.plans.batch import run_time_literal
from velora.schemas import GOLD, LEDGER_COLUMNS
from velora.sources.layers import current_version, read_layer, write_layer
from velora.sources.tables import read_table
from velora.sources.workspace import new_run_dir

#: Commits of applied batches after which their rows are merged.
MOST_RUNS = 10


def merge_order() -> list[Column]:
    """Survivor order among a vehicle's candidates.

    Lowest ``sale_id`` with NULL or blank ids last, then the lowest other
    event fields (NULLs last); on a full tie the existing row wins.
    """
    keys: list[Column] = [is_blank("sale_id").asc(), F.col("sale_id").asc_nulls_last()]
    for name in EVENT_FIELDS:
        if name not in ("sale_id", "vin_number"):
            keys.append(F.col(name).asc_nulls_last())
    keys.append(F.col("_source").asc())
    return keys


def cleaned_rows(events: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Valid events as rows of the cleaned-sales table, with the run's processing time."""
    valid = passing_rows(events.select(*EVENT_FIELDS))
    return valid.withColumn("processed_timestamp", run_time_literal(run_time)).select(*LEDGER_COLUMNS)


def merge_rows(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One row per vehicle out of the cleaned-sales table and new cleaned rows."""
    old = existing.select(*LEDGER_COLUMNS).withColumn("_source", F.lit(0))
    new = new_rows.select(*LEDGER_COLUMNS).withColumn("_source", F.lit(1))
    return first_per_key(old.unionByName(new), ["vin_number"], merge_order()).drop("_source")


def upsert_by_vin(existing: DataFrame, events: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Merge valid new events into the cleaned-sales table by vehicle id.

    A kept existing row is unchanged; a kept new row gets the run's
    processing time; vehicles without new events keep their rows.
    """
    return merge_rows(existing, cleaned_rows(events, run_time))


def silver_upsert_by_vin(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """Merge the landed events into the ledger and replace the table with the result."""
    target = silver_root or f"{new_run_dir(spark, 'upsert')}/silver"
    merged = upsert_by_vin(read_table(spark, root, "sale_ledger"), read_table(spark, root, "sale_events"))
    commit = write_layer(merged, target)
    return spark.read.parquet(f"{target}/{commit['version']}")


def gold_incremental_refresh(spark: SparkSession, root: str, gold_root: str | None = None) -> DataFrame:
    """Merge the landed events into the ledger, then replace the per-model aggregate
    with the aggregate of the merged table."""
    base = new_run_dir(spark, "refresh")
    merged = silver_upsert_by_vin(spark, root, f"{base}/silver")
    target = gold_root or f"{base}/gold"
    commit = write_layer(model_metrics(merged).select(*[f.name for f in GOLD.fields]), target)
    return spark.read.parquet(f"{target}/{commit['version']}")


def applied_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """Cleaned rows of the applied batches, and one row with only a ``batch_id`` for each of them."""
    commit = current_version(spark, root)
    return commit and spark.read.parquet(*[f"{root}/{run}" for run in (*commit["runs"], commit["version"])])


def apply_batches(spark: SparkSession, events: DataFrame, root: str, stop_after: int | None = None) -> int:
    """Apply the landing batches not yet applied, lowest ids first; returns their number.

    One commit adds the cleaned rows of all these batches together with their
    ids. A stop leaves them applied whole or not at all, and the next call goes on
    with whatever is missing, late batches with lower ids included. After
    ``MOST_RUNS`` commits their rows are merged into one folder, so that neither
    many small batches nor many runs slow down a later one. ``stop_after`` limits
    the batches of this call.
    """
    commit, held = current_version(spark, root), applied_rows(spark, root)
    if held is not None:
        events = events.join(held.where("vin_number IS NULL").select("batch_id"), "batch_id", "left_anti")
    ids = events.select("batch_id").distinct()
    if stop_after is not None:
        ids = ids.orderBy("batch_id").limit(stop_after)
        events = events.join(ids, "batch_id", "left_semi")
    applied = ids.count()
    if applied:
        runs = [*commit["runs"], commit["version"]] if commit else []
        rows = cleaned_rows(events).select(*LEDGER_COLUMNS)
        if len(runs) >= MOST_RUNS:
            rows, ids, runs = rows.union(held.where("vin_number IS NOT NULL").select(*LEDGER_COLUMNS)), ids.union(
                held.where("vin_number IS NULL").select("batch_id")
            ), []
        lowest = first_per_key(rows.withColumn("_source", F.lit(1)), ["vin_number"], merge_order()).drop("_source")
        state = lowest.unionByName(ids, allowMissingColumns=True)
        write_layer(state, root, after=commit["sequence"] if commit else -1, runs=runs)
    return applied


def read_applied(spark: SparkSession, ledger: DataFrame, root: str) -> DataFrame:
    """The cleaned-sales table with all applied batches merged in."""
    held = applied_rows(spark, root)
    return ledger.select(*LEDGER_COLUMNS) if held is None else merge_rows(ledger, held.where("vin_number IS NOT NULL"))


def incremental_batches_to_silver(spark: SparkSession, root: str, silver_root: str | None = None) -> DataFrame:
    """Apply every landing batch in order (stopping once midway and resuming) and
    return the cleaned-sales table after the last batch."""
    target = silver_root or f"{new_run_dir(spark, 'batches')}/silver"
    events = read_table(spark, root, "sale_events")
    apply_batches(spark, events, target, stop_after=1)
    apply_batches(spark, events, target)
    return read_applied(spark, read_table(spark, root, "sale_ledger"), target)


def changed_vehicles(fresh: DataFrame, existing: DataFrame) -> DataFrame:
    """(vin_number, new, old): vehicles whose event fields differ between two cleaned-sales tables.

    ``new`` or ``old`` is NULL where a table lacks the vehicle.
    """
    rows = [table.select("vin_number", F.struct(*EVENT_FIELDS).alias(name)) for table, name in ((fresh, "new"), (existing, "old"))]
    return rows[0].join(rows[1], "vin_number", "full_outer").where(~F.col("new").eqNullSafe(F.col("old")))


def change_set(fresh: DataFrame, existing: DataFrame) -> DataFrame:
    """Vehicles inserted, updated or deleted between a fresh cleaning result and
    the existing table (unchanged vehicles are left out)."""
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return changed_vehicles(fresh, existing).select(
        "vin_number",
        kind.alias("change_type"),
        F.col("old.sale_id").alias("old_sale_id"),
        F.col("new.sale_id").alias("new_sale_id"),
    )


def silver_change_set(spark: SparkSession, root: str) -> DataFrame:
    """Compare freshly cleaned landed events with the ledger, per vehicle."""
    fresh = clean_events(read_table(spark, root, "sale_events"))
    return change_set(fresh, read_table(spark, root, "sale_ledger"))


def touched_totals(changed: DataFrame, gold: DataFrame) -> DataFrame:
    """Totals of the models that changed vehicles belong to, before and after.

    Only the changed rows are summed: what a model gains and loses is added to
    its total in ``gold``.
    """
    sides = F.array(
        F.struct(F.col("new").alias("sale"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("sale"), F.lit(-1).alias("sign"))
    )
    moved = (
        changed.select(F.inline(sides)).select("sale.*", "sign").where(aggregatable())
        .groupBy("model_name")
        .agg(F.sum(F.col("price") * F.col("sign")).alias("revenue"), F.sum("sign").alias("cars"))
    )
    revenue, cars = (F.coalesce(c, F.lit(0)) for c in ("total_revenue", "cars_sold"))
    gone = cars + F.col("cars") == 0
    return moved.join(gold, "model_name", "left").select(
        "model_name",
        revenue.cast("double").alias("revenue_before"),
        cars.alias("cars_before"),
        F.when(gone, 0.0).otherwise(revenue + F.col("revenue")).alias("revenue_after"),
        (cars + F.col("cars")).alias("cars_after"),
    )


def refresh_gold(changed: DataFrame, gold_root: str) -> DataFrame:
    """Bring the aggregate layer up to date from ``changed_vehicles`` alone; returns the touched models.

    Other models keep their rows, and a model without sales leaves the layer.
    """
    spark = changed.sparkSession
    before = current_version(spark, gold_root)["sequence"]
    gold = read_layer(spark, gold_root, GOLD)
    report = f"{new_run_dir(spark, 'touched')}/models"
    touched_totals(changed, gold).write.parquet(report)
    touched = spark.read.parquet(report)
    after = touched.where("cars_after > 0").select("model_name", "revenue_after", "cars_after")
    write_layer(gold.join(touched, "model_name", "left_anti").union(after).coalesce(1), gold_root, after=before)
    return touched


def gold_delta_refresh(spark: SparkSession, root: str, gold_root: str | None = None) -> DataFrame:
    """Take the aggregate layer from the ledger's state to that of the freshly cleaned events.

    The layer is first written from the ledger where it doesn't exist yet.
    """
    target = gold_root or f"{new_run_dir(spark, 'delta')}/gold"
    ledger = read_table(spark, root, "sale_ledger")
    if current_version(spark, target) is None:
        write_layer(model_metrics(ledger), target)
    return refresh_gold(changed_vehicles(clean_events(read_table(spark, root, "sale_events")), ledger), target)
