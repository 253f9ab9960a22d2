"""Jobs over the cleaned-sales table (the ledger) and the published aggregate.

These are the dashboard's figures and charts plus the analyses built on the
same layers. Each takes a SparkSession and the folder holding the named
Parquet tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from velora.operators import aggregates, profiling, reports, series
from velora.schemas import GOLD, SILVER
from velora.sources.tables import read_table, table_path
from velora.sources.workspace import path_exists


log = logging.getLogger(__name__)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_ledger")


def published(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_totals")


def silver_to_gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per-model revenue and cars sold from the ledger (no write)."""
    return aggregates.model_metrics(ledger(spark, root))


def gold_guard_removed(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.gold_guard_removed(ledger(spark, root))


def model_country_revenue(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.model_country_revenue(ledger(spark, root))


def daily_model_revenue(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.daily_model_revenue(ledger(spark, root))


def revenue_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of days on which a model's daily revenue kept one level."""
    return series.revenue_segments(daily_model_revenue(spark, root))


def electric_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.electric_share_by_country(ledger(spark, root))


def revenue_share_by_model(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.revenue_share_by_model(ledger(spark, root))


def price_stats_by_model(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.price_stats_by_model(ledger(spark, root))


def top_models_by_country(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.top_models_by_country(ledger(spark, root))


def currency_mix(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.currency_mix(ledger(spark, root))


def gold_vs_silver_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.reconcile(published(spark, root), ledger(spark, root))


def _or_empty(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """A table with the columns of ``schema``; one that is missing counts as empty, as does a missing column."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, table_path(root, name)):
        return empty
    found = read_table(spark, root, name)
    if set(schema.names) <= set(found.columns):
        return found
    return found.select([c for c in schema.names if c in found.columns]).unionByName(empty, allowMissingColumns=True)


def gold_resolve_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.resolve_gold(_or_empty(spark, root, "model_totals", GOLD), _or_empty(spark, root, "sale_ledger", SILVER), GOLD)


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.dashboard_kpis(
        _or_empty(spark, root, "model_totals", GOLD), _or_empty(spark, root, "sale_ledger", SILVER)
    )


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Everything the dashboard shows: headline figures and four charts, one row per item.

    A missing layer counts as empty, and so does a chart whose columns are
    missing. The first 20 rows of each layer are logged as a preview. Without
    any data the log says so and there are no rows.
    """
    layers = {
        "aggregate": _or_empty(spark, root, "model_totals", GOLD),
        "cleaned sales": _or_empty(spark, root, "sale_ledger", SILVER),
    }
    previews = {name: reports.preview(layer, 20).collect() for name, layer in layers.items()}
    for name, rows in previews.items():
        log.info("%s, first rows: %s", name, rows)
    shown = reports.dashboard_rows(aggregates.resolve_gold(*layers.values(), GOLD), layers["cleaned sales"])
    if not any(previews.values()):
        log.warning("no data: both layers under %s are empty or missing", root)
        return shown.limit(0)
    return shown


def revenue_by_model(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_model(published(spark, root))


def cars_by_model(spark: SparkSession, root: str) -> DataFrame:
    return reports.cars_by_model(published(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_revenue(ledger(spark, root))


def cumulative_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.cumulative_daily_revenue(ledger(spark, root))


def daily_revenue_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_revenue_moving_average(ledger(spark, root))


def daily_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_revenue_forecast(ledger(spark, root))


def sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_country(ledger(spark, root))


def layer_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 cleaned sales by vehicle id."""
    return reports.preview(ledger(spark, root), 20, ["vin_number"])


def approx_price_quantiles_by_model(spark: SparkSession, root: str) -> DataFrame:
    from velora.operators.aggregates import counted_sales

    return profiling.approx_price_quantiles_by_model(counted_sales(ledger(spark, root)))


def price_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    from velora.operators.aggregates import counted_sales

    return profiling.price_anomaly_scores(counted_sales(ledger(spark, root)))
