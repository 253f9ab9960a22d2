"""Data-quality profiles of the landed events.

Counts that need a grand total take it as a scalar subquery; distinct counts
over many columns go through one unpivot and two aggregations instead of one
distinct aggregate per column.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velora.functions.rules import non_blank, strip_spaces


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs, blanks (text empty after removing spaces), distinct values, rows.

    Values are unpivoted to (column, value-as-text) and aggregated per distinct
    pair first, which also absorbs very frequent values map-side. Timestamps
    are rendered as epoch microseconds so distinct instants stay distinct in
    any session time zone.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    as_text = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        as_text.append(c.cast("string").alias(f.name))
    long = df.select(*as_text).unpivot([], list(df.columns), "column_name", "value")
    pairs = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_string = F.col("column_name").isin(sorted(string_cols)) if string_cols else F.lit(False)
    blank = is_string & F.col("value").isNotNull() & (strip_spaces("value") == "")
    columns = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, df.columns))).alias("column_name"))
    counted = pairs.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("long").alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.sum("n").cast("long").alias("total_count"),
    )
    return columns.join(counted, "column_name", "left").na.fill(0)


def sale_id_conflicts(events: DataFrame) -> DataFrame:
    """Sale ids (exact, non-blank) used with two or more distinct vehicle ids."""
    return (
        events.where(non_blank("sale_id"))
        .groupBy("sale_id")
        .agg(F.count_distinct("vin_number").alias("vin_count"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("vin_count") >= 2)
    )


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (NULL stays NULL)."""
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def canonical_model_name(c: str = "model_name"):
    """NFC form, surrounding white space removed, inner runs made one space, lower case."""
    squeezed = F.regexp_replace(nfc(F.col(c)), r"\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))


def model_name_variants(events: DataFrame) -> DataFrame:
    """Spelling variants of model names grouped under one canonical name.

    Rows are counted per exact name first; the Unicode normalisation (the one
    step Spark has no built-in for) then runs once per distinct name, not once
    per row.
    """
    per_name = events.where(non_blank("model_name")).groupBy("model_name").agg(F.count(F.lit(1)).alias("rows"))
    named = per_name.withColumn("canonical_name", canonical_model_name())
    w = Window.partitionBy("canonical_name")
    return named.select(
        "model_name",
        "canonical_name",
        "rows",
        F.count(F.lit(1)).over(w).alias("variants"),
    )


def heavy_hitter_vins(passing: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Vehicle ids holding at least ``min_share`` percent of the valid rows.

    Row counts per vehicle are exact (partial counts are combined before the
    shuffle, so a vehicle with a third of all rows costs one row per input
    partition); the total is a scalar subquery.
    """
    n = passing.agg(F.count(F.lit(1))).scalar()
    counts = passing.groupBy("vin_number").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.where(F.col("est_rows") * 100.0 >= n * F.lit(min_share)).select(
        "vin_number", "est_rows", (100.0 * F.col("est_rows") / n).alias("share")
    )


def approx_distinct_vins_by_model(passing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per model (relative error ``rsd``)."""
    return passing.groupBy("model_name").agg(
        F.approx_count_distinct("vin_number", rsd=rsd).cast("double").alias("distinct_vins")
    )


def approx_price_quantiles_by_model(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 price per model (rank error about 1/``accuracy``)."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return silver.groupBy("model_name").agg(q.alias("q")).select(
        "model_name",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


#: Groups (model and country) whose statistics are broadcast.
MOST_GROUPS = 100_000


def price_anomaly_scores(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Robust z-score of each sale's price within its (model, country) group.

    score = |price - median| / (1.4826 * MAD), with median and median absolute
    deviation estimated per group by ``percentile_approx``. The group statistics,
    one row per (model, country), are broadcast if they are few.
    """
    keys = ["model_name", "country"]

    def with_stats(rows: DataFrame, *stats: Column) -> DataFrame:
        groups = rows.groupBy(*keys).agg(*stats).withColumnsRenamed({k: f"_{k}" for k in keys})
        if groups.limit(MOST_GROUPS + 1).count() <= MOST_GROUPS:
            groups = F.broadcast(groups)
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        return rows.join(groups, same, "left").drop(*[f"_{k}" for k in keys])

    sales = silver.select("vin_number", "sale_id", "price", *keys)
    dev = with_stats(sales, F.percentile_approx("price", 0.5, accuracy).alias("median_price")).withColumn(
        "abs_dev", F.abs(F.col("price") - F.col("median_price"))
    )
    scored = with_stats(
        dev, F.percentile_approx("abs_dev", 0.5, accuracy).alias("mad"), F.avg("abs_dev").alias("mean_abs_dev")
    )
    # 1.4826 * MAD and 1.2533 * mean absolute deviation both estimate the
    # standard deviation of normal data; the second covers groups whose
    # prices are mostly identical (MAD of zero).
    scale = F.when(F.col("mad") > 0, F.col("mad") * F.lit(1.4826)).otherwise(
        F.col("mean_abs_dev") * F.lit(1.2533)
    )
    score = F.when(scale > 0, F.col("abs_dev") / scale).when(F.col("abs_dev").isNotNull(), F.lit(0.0))
    return scored.select(
        "vin_number", "sale_id", "model_name", "country", "price", "median_price", "mad",
        score.alias("anomaly_score"),
    )
