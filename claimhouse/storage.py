"""Shared storage utilities: scratch directories, completion markers and directory listings."""

import atexit
import re
import shutil
import tempfile
import uuid
from weakref import WeakKeyDictionary

import pyarrow.fs
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"
GLOB_CHARACTER = r"[\\*?\[\]{}]"
# For Parquet tables that are mostly keys and hex digests, which compress poorly with Spark's default codec.
DENSE_CODEC = "zstd"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, where all executors reach it. It goes when the application ends."""
    folder = f"{_ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, path = hadoop_location(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, the cheapest option when all its columns are read several times."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise ``df`` as a scratch Parquet table, retained until it is dropped or the application exits.

    Like a checkpoint, it survives executor loss. It is slower to write, but gives downstream steps column
    pruning and the optimiser accurate size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    df.write.parquet(folder, mode="append", compression=compression)
    table = spark.read.schema(df.schema).parquet(folder)
    _scratch_tables[table] = folder
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables from :func:`materialise` that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _scratch_tables.pop(table, None):
            fs, path = hadoop_location(table.sparkSession, folder)
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def hadoop_location(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``uri``, using the session's credentials."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def as_java_list(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Convert a Java array to a Java list without a Py4J call per element."""
    return spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jvm.scala.Predef.genericWrapArray(array)
    )


def glob_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(GLOB_CHARACTER, r"\\\g<0>", path)


def arrow_location(spark: SparkSession, uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for ``uri``, for use in Python tasks."""
    fs, path = hadoop_location(spark, uri)
    qualified = fs.makeQualified(path).toUri()
    if qualified.getScheme() == "file":
        return pyarrow.fs.LocalFileSystem(), qualified.getPath()
    return pyarrow.fs.FileSystem.from_uri(
        qualified.toString().replace("s3a://", "s3://", 1)
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to ``folder``. Overwriting the folder removes the marker."""
    fs, marker = hadoop_location(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(marker).close()


def completed_at(spark: SparkSession, folder: str) -> int | None:
    """Return when ``folder`` was marked complete, in epoch milliseconds, or None if it is missing or incomplete."""
    fs, marker = hadoop_location(spark, f"{folder}/{COMPLETE_MARKER}")
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


def list_completed_numbers(spark: SparkSession, prefix: str) -> list[int]:
    """Return every N for which the directory ``<prefix>N`` is marked complete, in ascending order."""
    return _list_path_numbers(spark, prefix, f"/{COMPLETE_MARKER}")


def latest_completed_number(spark: SparkSession, prefix: str) -> int | None:
    """Return the highest of :func:`list_completed_numbers`, or None, without checking older directories."""
    descending = reversed(_list_path_numbers(spark, prefix, ""))
    return next(
        (
            number
            for number in descending
            if completed_at(spark, f"{prefix}{number}") is not None
        ),
        None,
    )


def _list_path_numbers(spark: SparkSession, prefix: str, suffix: str) -> list[int]:
    fs, pattern = hadoop_location(spark, f"{glob_pattern(prefix)}*{suffix}")
    if not (statuses := fs.globStatus(pattern)):
        return []
    listing = as_java_list(
        spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    ).toString()
    stem = prefix.rpartition("/")[2]
    return sorted(
        map(
            int,
            re.findall(
                rf"/{re.escape(stem)}(\d+){re.escape(suffix)}(?=, |]$)", listing
            ),
        )
    )


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave that setting out; it gets a temporary folder that lasts until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = temp_dir = tempfile.mkdtemp(prefix="claimhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
