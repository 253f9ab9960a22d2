"""Dashboard figures, rankings and daily time series.

Every report aggregates first and only then orders or windows, so anything
that needs a global order (a rank over models, a running total over days)
works on a table with one row per model or per day, never on raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velora.functions.rules import day_end_micros, sale_date


def dashboard_kpis(published: DataFrame, silver: DataFrame) -> DataFrame:
    """One row: total revenue, cars sold, distinct models, electric share.

    Totals come from the published aggregate as it is (even when stale); the
    electric share from cleaned sales, ignoring rows without a flag. The share
    is a scalar subquery, so the two inputs are never joined.
    """
    flagged = silver.agg(
        F.count("is_electric").alias("flagged"),
        F.count_if(F.col("is_electric")).alias("electric"),
    ).select(
        F.when(F.col("flagged") > 0, 100.0 * F.col("electric") / F.col("flagged")).otherwise(F.lit(0.0))
    )
    return published.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).cast("double").alias("total_revenue"),
        F.coalesce(F.sum("cars_sold"), F.lit(0)).cast("long").alias("cars_sold"),
        F.count_distinct("model_name").alias("models_count"),
    ).select("*", flagged.scalar().alias("electric_share"))


def dashboard_rows(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """All dashboard reports as rows (report, item, value, position).

    The reports are the headline figures (``kpi``), ``revenue_by_model``,
    ``cars_by_model``, ``daily_revenue`` and ``sales_by_country``. Positions are
    given on the reports' own rows: one per figure, model, day or country.
    """
    names = ["total_revenue", "cars_sold", "models_count", "electric_share"]
    figures = dashboard_kpis(gold, silver).select(*[F.col(c).cast("double") for c in names])
    place = F.array_position(F.array(*map(F.lit, names)), F.col("item"))
    rows = figures.unpivot([], names, "item", "value").select(
        F.lit("kpi").alias("report"), "item", "value", place.cast("long").alias("position")
    )
    charts = {
        "revenue_by_model": (gold, "model_name", "total_revenue"),
        "cars_by_model": (gold, "model_name", "cars_sold"),
        "daily_revenue": (daily_revenue(silver), "sale_date", "daily_revenue"),
        "sales_by_country": (sales_by_country(silver), "country", "sales"),
    }
    for report, (table, item, value) in charts.items():
        chart = table.select(F.col(item).cast("string").alias("item"), F.col(value).cast("double").alias("value"))
        order = [F.col("item")] if report == "daily_revenue" else [F.col("value").desc(), F.col("item")]
        position = F.row_number().over(Window.orderBy(*order)).cast("long")
        rows = rows.unionByName(
            chart.where("item IS NOT NULL AND value IS NOT NULL").select(
                F.lit(report).alias("report"), "item", "value", position.alias("position")
            )
        )
    return rows


def ranked(gold: DataFrame, measure: str, rank_name: str) -> DataFrame:
    """Published models ranked by ``measure`` descending, ties by model name.

    The input is the per-model aggregate (one row per model), so the single
    ordered window runs over a table bounded by the number of models.
    """
    w = Window.orderBy(F.col(measure).desc(), F.col("model_name").asc())
    return (
        gold.select("model_name", measure)
        .withColumn(rank_name, F.row_number().over(w).cast("long"))
        .orderBy(rank_name)
    )


def revenue_by_model(gold: DataFrame) -> DataFrame:
    return ranked(gold, "total_revenue", "revenue_rank")


def cars_by_model(gold: DataFrame) -> DataFrame:
    return ranked(gold, "cars_sold", "cars_rank")


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Revenue per calendar day of sale; rows without a date or price are dropped."""
    return (
        silver.select(sale_date("sale_timestamp").alias("sale_date"), "price")
        .where(F.col("sale_date").isNotNull() & F.col("price").isNotNull())
        .groupBy("sale_date")
        .agg(F.sum("price").alias("daily_revenue"))
        .orderBy("sale_date")
    )


def cumulative_daily_revenue(silver: DataFrame) -> DataFrame:
    """Daily revenue with its running total from the first day of sales."""
    w = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_revenue(silver).withColumn("cumulative_revenue", F.sum("daily_revenue").over(w)).orderBy(
        "sale_date"
    )


def daily_revenue_moving_average(silver: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue and its trailing ``days``-day average; days without sales count as 0."""
    day_number = F.unix_date("sale_date")
    w = Window.orderBy(day_number).rangeBetween(-(days - 1), 0)
    return (
        daily_revenue(silver)
        .withColumn("avg_7d", F.sum("daily_revenue").over(w) / F.lit(float(days)))
        .orderBy("sale_date")
    )


def sales_by_country(silver: DataFrame) -> DataFrame:
    """Cleaned sales per exact country text, most sales first."""
    return (
        silver.where(F.col("country").isNotNull() & F.col("sale_id").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("sales"))
        .orderBy(F.col("sales").desc(), F.col("country").asc())
    )


def preview(df: DataFrame, n: int = 20, order_by: list | None = None) -> DataFrame:
    """Up to ``n`` rows for a quick look; the first ``n`` in ``order_by`` when given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def late_arrival_report(passing: DataFrame) -> DataFrame:
    """Per sale day: valid rows, and those that landed after the day had closed (UTC)."""
    dated = passing.select(sale_date("sale_timestamp").alias("sale_date"), "ingest_time").where(
        F.col("sale_date").isNotNull()
    )
    late = F.unix_micros(F.col("ingest_time")) >= day_end_micros("sale_date")
    agg = dated.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
    )
    return agg.withColumn("late_share", 100.0 * F.col("late_rows") / F.col("rows"))


def daily_revenue_forecast(silver: DataFrame, horizon: int = 14, half_life: int = 30) -> DataFrame:
    """Forecast daily revenue for the ``horizon`` days after the last sale day.

    Model: a least-squares linear trend over all calendar days (missing days
    count as zero revenue) times a day-of-week factor, the mean ratio of actual
    to trend on that weekday. A day's weight halves every ``half_life`` days of
    age. A sale dated after it was processed is no sale yet and is left out.
    The work is done on the daily series, one row per day.
    """
    written = F.to_date("processed_timestamp")
    real = F.coalesce(sale_date("sale_timestamp") <= written, F.lit(True))
    daily = daily_revenue(silver.where(real))
    span = daily.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))
    history = (
        span.select("last", F.explode(F.sequence("first", "last")).alias("sale_date"))
        .join(daily, "sale_date", "left")
        .select(
            F.coalesce("daily_revenue", F.lit(0.0)).alias("y"),
            (-F.datediff("last", "sale_date")).cast("double").alias("x"),
            F.dayofweek("sale_date").alias("dow"),
        )
        .withColumn("w", F.pow(F.lit(2.0), F.col("x") / half_life))
    )
    sums = history.agg(
        *[F.sum(F.expr(e)).alias(n) for n, e in (("s", "w"), ("sx", "w*x"), ("sy", "w*y"), ("sxx", "w*x*x"), ("sxy", "w*x*y"))]
    )
    line = sums.select(
        F.coalesce(F.expr("try_divide(s*sxy - sx*sy, s*sxx - sx*sx)"), F.lit(0.0)).alias("slope"), "s", "sx", "sy"
    ).select("slope", ((F.col("sy") - F.col("slope") * F.col("sx")) / F.col("s")).alias("level"))
    trend = F.col("level") + F.col("slope") * F.col("x")
    seasonal = (
        history.join(F.broadcast(line))
        .where(trend > 0)
        .groupBy("dow")
        .agg((F.sum(F.col("w") * F.col("y") / trend) / F.sum("w")).alias("factor"))
    )
    future = span.select("last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("x")).select(
        F.date_add("last", F.col("x")).alias("forecast_date"), "x"
    )
    return (
        future.withColumn("dow", F.dayofweek("forecast_date"))
        .join(F.broadcast(line))
        .join(seasonal, "dow", "left")
        .select(
            "forecast_date",
            F.greatest(trend * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)).alias("forecast_revenue"),
            trend.alias("trend_revenue"),
        )
        .orderBy("forecast_date")
    )
