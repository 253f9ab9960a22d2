"""Reading and replacing the cleaned and aggregate layers.

A layer folder holds immutable version folders and a ``_commits`` folder. A
write puts the new rows in a fresh version folder and only then adds a commit
file naming it, so a reader sees the old layer or the new one, never a partly
written one. A stop at any point leaves at most an unreferenced version folder
behind, and rerunning the job is always safe.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velora.sources.workspace import delete_folder, read_text_file, replace_text_file, write_text_file

COMMITS = "_commits"
HINT = "latest"


def _commit_path(root: str, number: int) -> str:
    return f"{root}/{COMMITS}/{number:012d}.json"


def current_version(spark: SparkSession, root: str) -> dict | None:
    """The latest commit of a layer, or None when nothing was committed.

    A hint file names a recent commit, and the search goes on from there, so
    its cost doesn't grow with the number of commits.
    """
    root = root.rstrip("/")
    hint = read_text_file(spark, f"{root}/{COMMITS}/{HINT}")
    number = int(hint) if hint and hint.isdigit() else 0
    text = read_text_file(spark, _commit_path(root, number))
    while text and (later := read_text_file(spark, _commit_path(root, number + 1))):
        number, text = number + 1, later
    return json.loads(text) if text else None


class ConcurrentWriteError(RuntimeError):
    """Another job replaced the layer while this one built on its former contents."""


def write_layer(df: DataFrame, root: str, after: int | None = None, **info) -> dict:
    """Replace a layer's contents with ``df`` all-or-nothing.

    ``info`` is stored with the commit (for example a processed batch id) so
    that resumable jobs can tell where they stopped. A job whose rows build on
    the layer's contents passes the number of that commit as ``after`` (-1 for
    none); if another job has committed since, ``ConcurrentWriteError`` is raised.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    version = f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{root}/{version}")
    while True:
        latest = current_version(spark, root)
        number = latest["sequence"] + 1 if latest else 0
        if after is not None and number != after + 1:
            raise ConcurrentWriteError(f"{root} has a commit after number {after}")
        commit = {"version": version, "sequence": number, **info}
        if write_text_file(spark, _commit_path(root, number), json.dumps(commit)):
            replace_text_file(spark, f"{root}/{COMMITS}/{HINT}", str(number))
            return commit


class LayerWriter:
    """Replaces a layer again and again in one run, and deletes its own versions once they are old.

    The newest ``keep`` versions stay, so readers have that many writes' time to
    finish. Versions of other runs are never touched.
    """

    def __init__(self, root: str, keep: int = 10):
        self.root, self.keep = root.rstrip("/"), keep
        self._written: list[str] = []

    def write(self, df: DataFrame, **info) -> dict:
        commit = write_layer(df, self.root, **info)
        self._written.append(commit["version"])
        if len(self._written) > self.keep:
            delete_folder(df.sparkSession, f"{self.root}/{self._written.pop(0)}")
        return commit


def read_layer(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The committed rows of a layer.

    With no commit yet, a typed empty table when ``schema`` is given, else None.
    """
    root = root.rstrip("/")
    commit = current_version(spark, root)
    if commit is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/{commit['version']}")


def read_layer_tree(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every ``*.parquet`` file under ``root`` at any depth, aligned by column name.

    Files with differing columns are merged by name; a column absent from a
    file reads as NULL. Checksums, markers and other files are ignored. A
    missing root or one without Parquet files gives an empty table (typed when
    ``schema`` is given).
    """
    from velora.sources.workspace import path_exists

    empty = spark.createDataFrame([], schema if schema is not None else T.StructType([]))
    if not path_exists(spark, root):
        return empty
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.parquet", mergeSchema="true")
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(root)
    except Exception as exc:  # an existing root with no Parquet file at all
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "PATH_NOT_FOUND" in str(exc):
            return empty
        raise
