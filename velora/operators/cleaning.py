"""Cleaning raw sale events: validation rules, deduplication and the funnel.

Rules apply in order: price, required fields, deduplication per vehicle. Each
rejected row is charged to the first rule it fails.

Deduplication keeps one row per exact ``vin_number`` with ``row_number() == 1``
over a deterministic order. Catalyst plans that as a partial
``WindowGroupLimit`` before the shuffle, so a vehicle that holds a third of
all rows still sends at most one row per input partition across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velora.functions.rules import (
    EVENT_FIELDS,
    nulls_last_order,
    price_value,
    required_fields_present,
    valid_price,
)

# Tie-breaks after the event fields, for rows read from the landed-events table.
LANDING_TIEBREAK = ("ingest_time", "batch_id", "source_file")

PRICE = "price"
REQUIRED = "required_fields"
DUPLICATE = "duplicate"


def keep_order(with_landing: bool = False, price_col: str | Column = "price_number") -> list[Column]:
    """Survivor order within one vehicle: lowest ``sale_id``, then lowest other event fields.

    Text compares in code-point order, the price as a number, false before
    true, NULLs last; optionally the landing columns break remaining ties.
    """
    keys: list[Column] = []
    for name in EVENT_FIELDS:
        if name == "vin_number":
            continue
        col = (F.col(price_col) if isinstance(price_col, str) else price_col) if name == "price" else F.col(name)
        keys.append(col.asc_nulls_last())
    if with_landing:
        keys += [F.col(c).asc_nulls_last() for c in LANDING_TIEBREAK]
    return keys


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first in ``order``. Skew-safe (partial group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def positive_price_filter(events: DataFrame) -> DataFrame:
    """Rows whose price reads as a finite number above zero; price becomes a double."""
    return events.where(valid_price("price")).withColumn("price", price_value("price"))


def required_fields_filter(events: DataFrame) -> DataFrame:
    """Rows whose ``vin_number``, ``sale_id`` and ``model_name`` are present and not blank."""
    return events.where(required_fields_present())


def passing_rows(events: DataFrame) -> DataFrame:
    """Rows passing the price and required-field rules, with ``price`` as a double."""
    return events.where(valid_price("price") & required_fields_present()).withColumn(
        "price", price_value("price")
    )


def deduplicate_raw_by_vin(events: DataFrame) -> DataFrame:
    """One unvalidated landed row per exact ``vin_number`` (NULL is one group).

    The survivor has the lowest ``sale_id`` (NULL last), then the earliest
    ``ingest_time``, the lowest ``batch_id`` and the lowest ``source_file``.
    """
    order = [F.col("sale_id").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in LANDING_TIEBREAK]
    return first_per_key(events, ["vin_number"], order)


def clean_events(events: DataFrame, *carried: str, tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """Validated, deduplicated events: the eight event fields, price as a double, and the ``carried`` columns.

    Events equal in all fields compete by the ``tiebreak`` columns, lowest first.
    """
    typed = events.select(*EVENT_FIELDS, *carried, *tiebreak).withColumn(
        "is_electric", F.col("is_electric").try_cast("boolean")
    )
    order = keep_order(price_col="price") + nulls_last_order(tiebreak)
    return first_per_key(passing_rows(typed), ["vin_number"], order).select(*EVENT_FIELDS, *carried)


def rule_failed(price_col: str = "price") -> Column:
    """The first validation rule a raw row fails, NULL when it passes both."""
    return (
        F.when(~valid_price(price_col), F.lit(PRICE))
        .when(~required_fields_present(), F.lit(REQUIRED))
    )


def cleaning_funnel(events: DataFrame) -> DataFrame:
    """One row counting what each rule removes and how many rows survive.

    ``final_count`` is the number of distinct ``vin_number`` among passing
    rows; the duplicates are the passing rows beyond one per vehicle. A single
    aggregation with one distinct key: partial counts are combined per vehicle
    before the shuffle, so repeated vehicles never pile up in one task.
    """
    reason = rule_failed()
    counted = events.select(reason.alias("reason"), "vin_number").agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(F.col("reason") == PRICE).alias("removed_by_price"),
        F.count_if(F.col("reason") == REQUIRED).alias("removed_by_required_fields"),
        F.count_if(F.col("reason").isNull()).alias("passing"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("vin_number"))).alias("final_count"),
    )
    return counted.select(
        "input_count",
        "removed_by_price",
        "removed_by_required_fields",
        (F.col("passing") - F.col("final_count")).alias("removed_as_duplicates"),
        "final_count",
    )


def tag_rejections(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into (kept rows, rejected rows with ``reject_reason``).

    The kept row of a vehicle is its passing row with the lowest event fields,
    then the earliest landing. Duplicates are the passing rows minus one copy
    of each kept row (a bag difference), so every input row lands on exactly
    one side and exact repeats of a kept row are charged as duplicates.
    """
    cols = events.columns
    tagged = events.withColumn("reject_reason", rule_failed())
    passing = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    ranked = passing.withColumn("price_number", price_value("price"))
    kept = first_per_key(ranked, ["vin_number"], keep_order(True, "price_number")).select(*cols)
    duplicates = passing.exceptAll(kept).withColumn("reject_reason", F.lit(DUPLICATE))
    failed = tagged.where(F.col("reject_reason").isNotNull())
    return kept, failed.unionByName(duplicates)


def funnel_by_batch(events: DataFrame) -> DataFrame:
    """The cleaning funnel per landing batch (duplicates judged across all batches)."""
    reason = rule_failed()
    per_batch = events.select("batch_id", reason.alias("reason")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(F.col("reason") == PRICE).alias("removed_by_price"),
        F.count_if(F.col("reason") == REQUIRED).alias("removed_by_required_fields"),
        F.count_if(F.col("reason").isNull()).alias("passing"),
    )
    ranked = passing_rows(events).withColumn("price_number", F.col("price"))
    kept = first_per_key(ranked, ["vin_number"], keep_order(True, "price_number"))
    kept_per_batch = kept.groupBy("batch_id").agg(F.count(F.lit(1)).alias("final_count"))
    joined = per_batch.join(kept_per_batch, on="batch_id", how="left")
    final = F.coalesce(F.col("final_count"), F.lit(0))
    return joined.select(
        "batch_id",
        "input_count",
        "removed_by_price",
        "removed_by_required_fields",
        (F.col("passing") - final).alias("removed_as_duplicates"),
        final.alias("final_count"),
    )


def duplicate_vin_report(events: DataFrame) -> DataFrame:
    """Vehicles with two or more valid rows: how many, distinct sale ids, surviving id."""
    return (
        passing_rows(events)
        .groupBy("vin_number")
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.count_distinct("sale_id").alias("distinct_sale_ids"),
            F.min("sale_id").alias("kept_sale_id"),
        )
        .where(F.col("valid_rows") >= 2)
    )


def price_conform(events: DataFrame) -> DataFrame:
    """Raw price text beside the number it reads as (NULL when unreadable)."""
    return events.select("source_file", "ingest_time", "price", price_value("price").alias("price_value"))
