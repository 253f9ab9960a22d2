"""Corrections of the layers: taking back landing batches, repairing cleaned sales, erasing vehicles.

Each job replaces one layer after another, every one all-or-nothing, and ends
with the aggregate. Running it again after a stop completes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.functions.rules import EVENT_FIELDS, required_fields_present
from velora.operators.aggregates import model_metrics
from velora.operators.cleaning import PRICE, REQUIRED, clean_events, passing_rows
from velora.plans.batch import stamp, to_silver_rows, write_gold, write_silver
from velora.plans.incremental import changed_vehicles
from velora.schemas import SILVER
from velora.sources.layers import current_version, read_layer, write_layer
from velora.sources.tables import read_table
from velora.sources.workspace import new_run_dir


def without_batches(events: DataFrame, withdrawn_root: str) -> DataFrame:
    """Landed events apart from those of batches that were taken back."""
    withdrawn = read_layer(events.sparkSession, withdrawn_root)
    return events if withdrawn is None else events.join(withdrawn, "batch_id", "left_anti")


def take_back_batches(
    events: DataFrame,
    batches: DataFrame,
    silver_root: str,
    gold_root: str,
    withdrawn_root: str,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Bring both layers to the state they would have if ``batches`` (``batch_id``) had never landed.

    Returns (vin_number, old, new) of each vehicle whose sale changed; ``new`` is
    NULL where none is left. The batches are noted under ``withdrawn_root``, where
    ``without_batches`` finds them for later runs. Only vehicles whose kept sale
    landed with such a batch are cleaned again.
    """
    spark = events.sparkSession
    batches = batches.select("batch_id")
    earlier = read_layer(spark, withdrawn_root)
    write_layer((batches if earlier is None else batches.union(earlier)).distinct().coalesce(1), withdrawn_root)
    withdrawn = read_layer(spark, withdrawn_root)

    before = current_version(spark, silver_root)["sequence"]
    silver = read_layer(spark, silver_root)
    faulty = passing_rows(events.join(withdrawn, "batch_id", "left_semi")).select(*EVENT_FIELDS).distinct().alias("faulty")
    same = F.col("kept.vin_number") == F.col("faulty.vin_number")
    for name in EVENT_FIELDS:
        same &= F.col(f"kept.{name}").eqNullSafe(F.col(f"faulty.{name}"))
    suspects = silver.alias("kept").join(faulty, same, "left_semi")
    rest = without_batches(events, withdrawn_root).join(suspects.select("vin_number"), "vin_number", "left_semi")
    report = f"{new_run_dir(spark, 'taken-back')}/vehicles"
    changed_vehicles(clean_events(rest), suspects).write.parquet(report)
    changed = spark.read.parquet(report)

    replaced = stamp(changed.where("new IS NOT NULL").select("new.*"), run_time)
    kept = silver.join(changed, "vin_number", "left_anti")
    write_layer(kept.unionByName(replaced, allowMissingColumns=True), silver_root, after=before)
    write_gold(read_layer(spark, silver_root, SILVER), gold_root)
    return changed


def landing_batch_rollback(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Take back the landing batch with the most rows and list the vehicles whose sale changed.

    The cleaned-sales layer is first written from all events where it doesn't exist yet.
    """
    target = out_root or new_run_dir(spark, "rollback")
    events = read_table(spark, root, "sale_events")
    if current_version(spark, f"{target}/silver") is None:
        write_silver(events, f"{target}/silver")
    largest = events.groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id").limit(1)
    changed = take_back_batches(events, largest, f"{target}/silver", f"{target}/gold", f"{target}/withdrawn")
    return changed.select(
        "vin_number",
        F.when(F.col("new").isNull(), "removed").otherwise("replaced").alias("change"),
        F.col("old.sale_id").alias("old_sale_id"),
        F.col("new.sale_id").alias("new_sale_id"),
    )


def rule_broken() -> Column:
    """The first cleaning rule that a row of the cleaned-sales layer fails, NULL when it passes."""
    sound = (F.col("price") > 0) & (F.col("price") < float("inf"))
    return F.when(~F.coalesce(sound, F.lit(False)), PRICE).when(~required_fields_present(), REQUIRED)


def repair_silver(
    silver: DataFrame,
    events: DataFrame,
    silver_root: str,
    gold_root: str,
    quarantine_root: str,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Replace broken cleaned sales by what cleaning keeps of the landed events, or remove them.

    Writes the broken rows with their ``reason`` and ``replacement`` to the
    quarantine, the repaired layer and its aggregate; returns the quarantined rows.
    Only the landed events of broken vehicles are cleaned.
    """
    spark = silver.sparkSession
    judged = silver.withColumn("reason", rule_broken())
    broken = judged.where("reason IS NOT NULL")
    landed = events.join(broken.select("vin_number"), "vin_number", "left_semi")
    fresh = to_silver_rows(landed, run_time).select("vin_number", F.struct(*SILVER.names).alias("replacement"))
    write_layer(broken.join(fresh, "vin_number", "left"), quarantine_root)
    quarantined = read_layer(spark, quarantine_root)
    replaced = quarantined.where("replacement IS NOT NULL").select("replacement.*")
    sound = judged.where("reason IS NULL").drop("reason")
    write_layer(sound.unionByName(replaced, allowMissingColumns=True), silver_root)
    write_gold(read_layer(spark, silver_root, SILVER), gold_root)
    return quarantined


def cleaned_layer_repair(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Check the ledger against the cleaning rules, repair it from the landed events and list the broken sales."""
    target = out_root or new_run_dir(spark, "repair")
    ledger, events = read_table(spark, root, "sale_ledger"), read_table(spark, root, "sale_events")
    broken = repair_silver(ledger, events, f"{target}/silver", f"{target}/gold", f"{target}/quarantine")
    return broken.select(
        "vin_number",
        "reason",
        F.when(F.col("replacement").isNull(), "removed").otherwise("replaced").alias("action"),
        F.col("replacement.sale_id").alias("new_sale_id"),
    )


def names_vehicle(ids: list[str]) -> Column:
    """``vin_number`` equals one of ``ids`` apart from case and surrounding white space of any kind (never NULL)."""
    bare = F.regexp_replace("vin_number", r"(?U)\A[\s\x1C-\x1F]+|[\s\x1C-\x1F]+\z", "")
    return F.coalesce(F.upper(bare).isin([F.upper(F.lit(i)) for i in ids]), F.lit(False))


def erase_vehicles(raw: DataFrame, cleaned: DataFrame, ids: list[str], root: str, request: str) -> DataFrame:
    """Write the raw, cleaned and aggregate layers under ``root`` without the given vehicles.

    Returns each layer's rows before and how many were removed. The commits carry
    the name of the ``request``: running it again after a stop skips finished
    layers and returns the same report. Where the layers were replaced in place,
    their former versions still hold the vehicles until they are deleted.
    """
    spark = raw.sparkSession
    remaining = cleaned.where(~names_vehicle(ids))
    layers = {
        "raw": (raw, raw.where(~names_vehicle(ids))),
        "cleaned": (cleaned, remaining),
        "aggregate": (model_metrics(cleaned), model_metrics(remaining)),
    }
    report = []
    for layer, (before, after) in layers.items():
        commit = current_version(spark, f"{root}/{layer}")
        if commit is None or commit.get("request") != request:
            rows = before.count()
            counts = {"rows_before": rows, "rows_removed": rows - after.count()}
            commit = write_layer(after, f"{root}/{layer}", request=request, **counts)
        report.append((layer, commit["rows_before"], commit["rows_removed"]))
    return spark.createDataFrame(report, "layer string, rows_before bigint, rows_removed bigint")


def vehicle_erasure(
    spark: SparkSession, root: str, ids: tuple[str, ...] = ("XK7TS000000000001",), out_root: str | None = None
) -> DataFrame:
    """Erase vehicles (by default the test car) from all layers and report what was removed."""
    target = out_root or new_run_dir(spark, "erasure")
    return erase_vehicles(
        read_table(spark, root, "sale_events"), read_table(spark, root, "sale_ledger"), list(ids), target, "erasure"
    )
