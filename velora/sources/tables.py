"""Reading the named Parquet tables of a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed-files table in the shape of Spark's ``binaryFile`` source.

    Columns: ``path``, ``modificationTime``, ``length``, ``content`` (plus
    ``batch_id`` when the table carries it).
    """
    return read_table(spark, root, "bronze_documents").withColumnRenamed(
        "modification_time", "modificationTime"
    )
