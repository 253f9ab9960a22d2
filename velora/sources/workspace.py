"""Shared working folders and small file-system helpers.

Jobs that write layers or cut lineage need a folder that every executor can
reach. The cluster names it in ``spark.checkpoint.dir``; this module only reads
that setting and never invents a machine-local fallback.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: Option of Hadoop file systems that create a file only where none exists, in one step.
CONDITIONAL_CREATE = "fs.option.create.conditional.overwrite"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    from_context = spark.sparkContext.getCheckpointDir()
    if from_context:
        return from_context.rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can read and write."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder and return it."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{base}/rdd-checkpoints")
    return base


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/velora-runs/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 control file (a pointer or marker), None if absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def write_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small control file whole, or not at all; tells whether this call created it.

    An existing target is never replaced. Object stores that can create a file
    on condition that it doesn't exist do so; elsewhere the text goes to a
    sibling first, which is renamed without overwriting.
    """
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    if fs.exists(hpath):
        return False
    data = bytearray(text.encode("utf-8"))
    if fs.hasPathCapability(hpath, CONDITIONAL_CREATE):
        try:
            out = fs.createFile(hpath).recursive().opt(CONDITIONAL_CREATE, True).build()
            out.write(data)
            out.close()
            return True
        except Py4JJavaError:
            if fs.exists(hpath):
                return False
            raise
    sibling = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    _write(fs, sibling, data)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(context.makeQualified(sibling), context.makeQualified(hpath), overwrite)
        return True
    except Py4JJavaError:
        fs.delete(sibling, False)
        if fs.exists(hpath):
            return False
        raise


def _write(fs, hpath, data: bytearray) -> None:
    out = fs.create(hpath, True)
    try:
        out.write(data)
    finally:
        out.close()


def replace_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that only speeds up reading; a reader may find it half written."""
    fs, hpath = _fs_and_path(spark, path)
    _write(fs, hpath, bytearray(text.encode("utf-8")))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty when it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath)]
