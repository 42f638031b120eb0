"""Helpers for Hadoop-compatible file systems and scratch storage shared across the cluster."""

import re
import tempfile
import time
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from ticklake.session import configure, is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    apache = spark._jvm.org.apache
    children = (
        apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )
    if not children:
        return []
    # Fetch all paths as one string, "{a/b,a/c}", because thousands of individual Py4J calls take seconds.
    joined_paths = apache.commons.lang3.ArrayUtils.toString(children)[1:-1]
    return sorted(f",{joined_paths}".split(f",{children[0].getParent()}/")[1:])


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def age_in_seconds(spark: SparkSession, path: str) -> float:
    """Return the seconds since any file under a folder was last modified, using the folder's mtime if it has none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    mtimes = []
    while files.hasNext():
        mtimes.append(files.next().getModificationTime())
    return (
        time.time()
        - max(mtimes or [fs.getFileStatus(hadoop_path).getModificationTime()]) / 1000
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text to a small file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def rename_if_absent(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file unless the destination exists. Atomicity depends on the file system's rename."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    return not fs.exists(dst_path) and fs.rename(src_path, dst_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def escape_glob_path(path: str) -> str:
    """Escape wildcard characters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage and return its path. It is deleted on application exit."""
    path = f"{_get_shared_folder(spark).rstrip('/')}/ticklake-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed once and survives executor loss.

    `options` are passed to Spark's Parquet writer.
    """
    return _write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession)}/rows", **options
    )


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame without compression and return it with its size in bytes."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    materialized_df = _write_and_reload(
        df, path, compression="none", **{"parquet.enable.dictionary": "false"}
    )
    return materialized_df, size_in_bytes(df.sparkSession, path)


def _write_and_reload(df: DataFrame, path: str, **options: str) -> DataFrame:
    spark = configure(df.sparkSession)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob_path(path))


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    # Look up the fully qualified class name in one step to avoid a Py4J call per package segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
