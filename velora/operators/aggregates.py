"""Per-model aggregates of cleaned sales (the Gold layer) and their variants.

All of these are single hash aggregations: Spark combines partial sums per
input partition before the shuffle, so a handful of very large models costs
no more than many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velora.functions.rules import aggregatable, sale_date


def counted_sales(silver: DataFrame) -> DataFrame:
    """Cleaned-sales rows that the aggregation guard lets through."""
    return silver.where(aggregatable())


def model_metrics(silver: DataFrame) -> DataFrame:
    """Revenue and cars sold per exact ``model_name`` (the Gold layer)."""
    return counted_sales(silver).groupBy("model_name").agg(
        F.sum("price").alias("total_revenue"),
        F.count(F.lit(1)).alias("cars_sold"),
    )


def gold_guard_removed(silver: DataFrame) -> DataFrame:
    """One row: cleaned rows, and those the aggregation guard leaves out."""
    return silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(~aggregatable()).alias("removed_before_aggregation"),
    )


def model_country_revenue(silver: DataFrame) -> DataFrame:
    """Revenue and cars sold per (model, country); NULL country is its own group."""
    return counted_sales(silver).groupBy("model_name", "country").agg(
        F.sum("price").alias("total_revenue"),
        F.count(F.lit(1)).alias("cars_sold"),
    )


def daily_model_revenue(silver: DataFrame) -> DataFrame:
    """Revenue and cars sold per calendar day of sale and model."""
    dated = counted_sales(silver).withColumn("sale_date", sale_date("sale_timestamp"))
    return (
        dated.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date", "model_name")
        .agg(F.sum("price").alias("total_revenue"), F.count(F.lit(1)).alias("cars_sold"))
    )


def electric_share_by_country(silver: DataFrame) -> DataFrame:
    """Share of electric cars per exact country among rows with a flag."""
    agg = silver.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count("is_electric").alias("flagged"),
        F.count_if(F.col("is_electric")).alias("electric"),
    )
    share = F.when(F.col("flagged") > 0, 100.0 * F.col("electric") / F.col("flagged")).otherwise(F.lit(0.0))
    return agg.select("country", "flagged", "electric", share.alias("electric_share"))


def revenue_share_by_model(silver: DataFrame) -> DataFrame:
    """Each model's revenue and its percentage of all counted revenue.

    The grand total is a scalar subquery over the same rows, evaluated once;
    no row is moved to a single partition.
    """
    counted = counted_sales(silver)
    per_model = counted.groupBy("model_name").agg(F.sum("price").alias("total_revenue"))
    total = counted.agg(F.sum("price")).scalar()
    share = F.when(total != 0, 100.0 * F.col("total_revenue") / total)
    return per_model.select("model_name", "total_revenue", share.alias("revenue_share"))


def price_stats_by_model(silver: DataFrame) -> DataFrame:
    """Count, minimum, maximum and mean price per model."""
    return counted_sales(silver).groupBy("model_name").agg(
        F.count(F.lit(1)).alias("cars"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def top_models_by_country(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue models of each country (ties by model name)."""
    revenue = (
        counted_sales(silver)
        .where(F.col("country").isNotNull())
        .groupBy("country", "model_name")
        .agg(F.sum("price").alias("total_revenue"))
    )
    w = Window.partitionBy("country").orderBy(F.col("total_revenue").desc(), F.col("model_name").asc())
    return (
        revenue.withColumn("model_rank", F.row_number().over(w).cast("long"))
        .where(F.col("model_rank") <= k)
        .select("country", "model_rank", "model_name", "total_revenue")
    )


def currency_mix(silver: DataFrame) -> DataFrame:
    """Counted sales and unconverted revenue per exact currency text."""
    return counted_sales(silver).groupBy("currency").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("price").alias("revenue"),
    )


def electric_flag_consistency(events: DataFrame) -> DataFrame:
    """Per exact model name, how many rows flag electric true, false or not at all."""
    return events.groupBy("model_name").agg(
        F.count_if(F.col("is_electric")).alias("flag_true"),
        F.count_if(~F.col("is_electric")).alias("flag_false"),
        F.count_if(F.col("is_electric").isNull()).alias("flag_null"),
    )


def reconcile(published: DataFrame, silver: DataFrame) -> DataFrame:
    """Published per-model totals beside totals recomputed from cleaned sales.

    Both sides are per-model aggregates, so the full outer join is between
    two tables with one row per model.
    """
    pub = published.select(
        "model_name",
        F.col("total_revenue").alias("published_revenue"),
        F.col("cars_sold").alias("published_cars"),
    )
    rec = model_metrics(silver).select(
        "model_name",
        F.col("total_revenue").alias("recomputed_revenue"),
        F.col("cars_sold").alias("recomputed_cars"),
    )
    joined = pub.join(rec, on=pub.model_name.eqNullSafe(rec.model_name), how="full_outer")
    return joined.select(
        F.coalesce(pub.model_name, rec.model_name).alias("model_name"),
        "published_revenue",
        "recomputed_revenue",
        "published_cars",
        "recomputed_cars",
        (F.col("recomputed_revenue") - F.col("published_revenue")).alias("revenue_diff"),
        (F.col("recomputed_cars") - F.col("published_cars")).alias("cars_diff"),
    )


def resolve_gold(published: DataFrame | None, silver: DataFrame | None, schema) -> DataFrame:
    """The aggregate a dashboard shows: the published one if it has rows, else
    one computed from cleaned sales; an empty typed table when both are empty.
    A missing input (None) counts as empty.

    Deciding needs one short action (``isEmpty`` stops at the first row).
    """
    if published is not None and not published.isEmpty():
        return published.select(*[f.name for f in schema.fields])
    if silver is not None:
        return model_metrics(silver)
    spark = published.sparkSession if published is not None else SparkSession.active()
    return spark.createDataFrame([], schema)
