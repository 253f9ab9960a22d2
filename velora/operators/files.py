"""Audits of landed files and landing batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_landed_files(files: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with identical bytes under different paths.

    Files are grouped by SHA-256 digest and length, so only 40 bytes per file
    cross the shuffle instead of the content itself.
    """
    return (
        files.where(F.col("length") > 0)
        .groupBy(F.sha2(F.col("content"), 256).alias("digest"), F.col("length"))
        .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_path", "copies", "length")
    )


def landing_batch_audit(batches: DataFrame, *landed: DataFrame) -> DataFrame:
    """Upload log beside what landed, per batch id found in any input.

    ``landed`` are tables with a ``batch_id`` column (event rows, files); each
    row counts once. ``missing`` is planned minus landed, NULL when unlogged.
    """
    counts = None
    for df in landed:
        c = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed"))
        counts = c if counts is None else counts.unionByName(c)
    landed_per_batch = counts.groupBy("batch_id").agg(F.sum("landed").cast("long").alias("landed"))
    log = batches.select("batch_id", "status", "files_planned")
    joined = log.join(landed_per_batch, "batch_id", "full_outer")
    got = F.coalesce(F.col("landed"), F.lit(0)).cast("long")
    return joined.select(
        "batch_id",
        "status",
        "files_planned",
        got.alias("landed"),
        (F.col("files_planned") - got).alias("missing"),
    )


def json_type(value: Column) -> Column:
    """The type of a JSON value given as text: string, number, boolean, null, object or array."""
    first = F.substring(value, 1, 1)
    return (
        F.when(first == '"', "string").when(first == "{", "object").when(first == "[", "array")
        .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number")
    )


def other_field_counts(parsed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per field outside the event schema and type of its value: parsed events with it, and cleaned sales with it.

    Both tables carry ``other_fields`` as ``sources.bronze.parse_events`` gives them.
    """

    def fields(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode("other_fields").alias("field_name", "value"))

    kept = fields(cleaned).withColumn("kept", F.lit(1))
    return (
        fields(parsed).withColumn("kept", F.lit(0)).union(kept)
        .groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(F.count_if(F.col("kept") == 0).alias("events"), F.sum("kept").alias("cleaned_sales"))
    )
