"""The batch flow: landed files -> raw rows -> cleaned sales -> per-model aggregate.

``full_batch_run`` runs the stages in order:

1. gate: stop successfully, touching nothing, when no landed ``*.json`` file matches;
2. parse every matched file once into a staged raw table (corrupt files become
   corrupt rows), counting corrupt, parsed and contract-carrying rows with
   ``observe`` during that same write;
3. raise before any layer write when no parsed row carries a contract field;
4. clean (price, required fields, one row per vehicle) and replace the
   cleaned-sales layer, counting the funnel during the write;
5. aggregate per model and replace the aggregate layer;
6. publish the aggregate to a relational table (optional; failure is reported).

Each layer replacement is all-or-nothing (see ``velora.sources.layers``), so
rerunning after a stop at any point converges to the layers of one clean run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velora.functions.rules import EVENT_FIELDS, aggregatable, required_fields_present, valid_price
from velora.operators.aggregates import model_metrics
from velora.operators.cleaning import clean_events, rule_failed
from velora.schemas import GOLD, SILVER
from velora.sources import bronze
from velora.sources.jdbc import publish_jdbc
from velora.sources.layers import read_layer, write_layer

STAGES = ("gate", "parse", "contract", "silver", "gold", "publish")


@dataclass
class RunReport:
    """What one run of the batch flow did; ``staged`` is the folder of the parsed rows."""

    ran: bool
    corrupt_records: int = 0
    parsed_rows: int = 0
    contract_rows: int = 0
    funnel: dict = field(default_factory=dict)
    removed_before_aggregation: int = 0
    gold_rows: int = 0
    publish: dict | None = None
    staged: str | None = None


def run_time_literal(run_time: dt.datetime | None = None):
    """One processing time for all rows of a run, fixed before any action."""
    ts = run_time or dt.datetime.now(dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def stamp(df: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Add ``processed_timestamp`` (one value for the whole run)."""
    return df.withColumn("processed_timestamp", run_time_literal(run_time))


def to_silver_rows(events: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Cleaned sales in the layer's column order, with the run's processing time.

    Rows parsed from files keep their fields outside the event schema.
    """
    if bronze.OTHER_FIELDS not in events.columns:
        return stamp(clean_events(events), run_time).select(*SILVER.names)
    kept = clean_events(events, bronze.OTHER_FIELDS, tiebreak=("path", "position"))
    return stamp(kept, run_time).select(*SILVER.names, bronze.OTHER_FIELDS)


def write_silver(events: DataFrame, silver_root: str, run_time: dt.datetime | None = None) -> dict:
    """Clean raw rows, replace the cleaned-sales layer, and return the funnel.

    The funnel is observed while the layer is written: one pass over the raw
    rows. An empty input still writes a typed empty layer.
    """
    reason = rule_failed()
    raw = Observation("raw_funnel")
    observed = events.observe(
        raw,
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(reason == "price").alias("removed_by_price"),
        F.count_if(reason == "required_fields").alias("removed_by_required_fields"),
        F.count_if(valid_price() & required_fields_present()).alias("passing"),
    )
    kept = Observation("kept")
    rows = to_silver_rows(observed, run_time).observe(kept, F.count(F.lit(1)).alias("final_count"))
    write_layer(rows, silver_root)
    got = {k: int(v or 0) for k, v in raw.get.items()}
    final = int(kept.get.get("final_count") or 0)
    return {
        "input_count": got["input_count"],
        "removed_by_price": got["removed_by_price"],
        "removed_by_required_fields": got["removed_by_required_fields"],
        "removed_as_duplicates": got["passing"] - final,
        "final_count": final,
    }


def write_gold(silver: DataFrame, gold_root: str) -> dict:
    """Aggregate cleaned sales per model and replace the aggregate layer.

    Without cleaned sales the layer is typed and empty, and nothing was counted.
    """
    if silver.isEmpty():
        commit = write_layer(model_metrics(silver).select(*[f.name for f in GOLD.fields]), gold_root)
        return {"silver_rows": 0, "removed_before_aggregation": 0, "version": commit["version"]}
    guard = Observation("gold_guard")
    observed = silver.observe(
        guard,
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(~aggregatable()).alias("removed_before_aggregation"),
    )
    gold = model_metrics(observed).select(*[f.name for f in GOLD.fields])
    commit = write_layer(gold, gold_root)
    return {k: int(v or 0) for k, v in guard.get.items()} | {"version": commit["version"]}


def bronze_to_silver(spark: SparkSession, events: DataFrame, silver_root: str, run_time=None) -> tuple[DataFrame, dict]:
    """Replace the cleaned-sales layer from raw rows; returns (layer, funnel)."""
    funnel = write_silver(events, silver_root, run_time)
    return read_layer(spark, silver_root, SILVER), funnel


def silver_to_gold(spark: SparkSession, silver: DataFrame, gold_root: str) -> tuple[DataFrame, dict]:
    """Replace the aggregate layer from cleaned sales; returns (layer, guard counts)."""
    info = write_gold(silver, gold_root)
    return read_layer(spark, gold_root, GOLD), info


def full_batch_run(
    spark: SparkSession,
    files: DataFrame,
    silver_root: str,
    gold_root: str,
    staging_root: str,
    jdbc: dict | None = None,
    run_time: dt.datetime | None = None,
    on_stage: Callable[[str], None] | None = None,
) -> RunReport:
    """Run the whole batch flow over landed files (``binaryFile``-shaped rows).

    ``jdbc`` holds ``url``, ``table``, ``properties`` and optionally
    ``required``; without it nothing is published. ``on_stage`` is called with
    each stage name before the stage starts (progress reporting).
    """

    def enter(stage: str) -> None:
        if on_stage is not None:
            on_stage(stage)

    enter("gate")
    if not bronze.gate_has_input(bronze.file_inventory(files)):
        return RunReport(ran=False)

    enter("parse")
    parsed_metrics = Observation("parsed")
    carries = (
        F.col("sale_id").isNotNull() | F.col("vin_number").isNotNull()
        | F.col("model_name").isNotNull() | F.col("price").isNotNull()
    )
    parsed = bronze.parse_events(files).observe(
        parsed_metrics,
        F.count_if(F.col(bronze.CORRUPT).isNotNull()).alias("corrupt_records"),
        F.count_if(F.col(bronze.CORRUPT).isNull()).alias("parsed_rows"),
        F.count_if(F.col(bronze.CORRUPT).isNull() & F.coalesce(carries, F.lit(False))).alias("contract_rows"),
    )
    staged = f"{staging_root.rstrip('/')}/parsed-{uuid.uuid4().hex[:12]}"
    parsed.write.parquet(staged)
    m = {k: int(v or 0) for k, v in parsed_metrics.get.items()}
    report = RunReport(ran=True, staged=staged, **m)

    enter("contract")
    if m["parsed_rows"] > 0 and m["contract_rows"] == 0:
        raise bronze.ContractError(
            f"none of {m['parsed_rows']} parsed raw rows has sale_id, vin_number, model_name or price; "
            "no layer was written"
        )

    enter("silver")
    raw_rows = bronze.drop_corrupt(spark.read.parquet(staged))
    report.funnel = write_silver(raw_rows, silver_root, run_time)

    enter("gold")
    silver = read_layer(spark, silver_root, SILVER)
    info = write_gold(silver, gold_root)
    report.removed_before_aggregation = info["removed_before_aggregation"]
    gold = read_layer(spark, gold_root, GOLD)

    enter("publish")
    if jdbc is not None:
        report.publish = publish_jdbc(
            gold,
            jdbc["url"],
            jdbc["table"],
            jdbc.get("properties", {}),
            required=jdbc.get("required", False),
        )
    return report
