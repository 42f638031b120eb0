"""Read tick history written by other tools, tolerating varied layouts and corrupt files."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, timestamp_micros

from ticklake import folders, schemas
from ticklake.functions.clock import floor_div

log = logging.getLogger(__name__)

# Exceptions raised when a Spark job fails.
JOB_ERRORS = (PySparkException, Py4JJavaError)

_TIMESTAMP_COLUMN_NAMES = ("ts", "timestamp")


def read_history(
    spark: SparkSession,
    paths: Sequence[str],
    file_glob: str = "*",
    strict: bool = False,
) -> DataFrame:
    """Read Bronze rows with their `source_file` from directories or single files, ignoring missing paths.

    Columns are resolved by name. The timestamp column may be named `ts` or `timestamp` and use any unit, including
    the nanoseconds that pandas writes. Unreadable data is skipped, or fails the job if `strict`.

    Footers are read first. The timestamp column is scanned to classify the files only if Spark rejects a footer.
    """
    existing_paths = [
        _to_glob_pattern(spark, path) for path in paths if folders.exists(spark, path)
    ]
    if not existing_paths:
        return schemas.empty_dataframe(spark, f"{schemas.BRONZE}, source_file string")
    listing_options = {"recursiveFileLookup": True, "pathGlobFilter": file_glob}
    if ts_cols := _detect_timestamp_columns(spark, existing_paths, **listing_options):
        return _scan(
            spark, existing_paths, strict, ts_cols, "timestamp", **listing_options
        )

    df = _scan(
        spark,
        existing_paths,
        False,
        _TIMESTAMP_COLUMN_NAMES,
        "timestamp",
        **listing_options,
    )
    files = list_source_files(df)
    # Nanosecond files fail when the timestamp column is decoded.
    read_counts = _create_files_df(spark, files).join(
        _count_decoded_rows(df.select("source_file", "ts")), "source_file", "left"
    )
    fallback_files = {
        row.source_file for row in read_counts.where("read_rows IS NULL").collect()
    }
    if fallback_files:
        log.warning(
            "%d files are empty, damaged or in nanoseconds, such as %s",
            len(fallback_files),
            min(fallback_files),
        )
    standard_df = _scan(
        spark,
        map(_uri_to_literal_path, files - fallback_files),
        strict,
        _TIMESTAMP_COLUMN_NAMES,
        "timestamp",
    )
    nanos_df = _scan(
        spark,
        map(_uri_to_literal_path, fallback_files),
        strict,
        _TIMESTAMP_COLUMN_NAMES,
        "bigint",
    )
    return standard_df.union(
        nanos_df.withColumn("ts", timestamp_micros(floor_div(col("ts"), 1000)))
    )


def build_file_report(
    scan: DataFrame, read_df: DataFrame, footer_counts: DataFrame | None = None
) -> DataFrame:
    """Report `footer_rows`, `read_rows` (counted in `read_df`) and `is_whole` for every input file of `scan`.

    Both inputs need a `source_file` column. Counting `scan` decodes no columns, so it returns the footer row counts.
    `footer_rows` is null if a file's footer is unreadable or reports zero rows.

    To avoid rescanning, `read_df` may be a `count_rows_by_file` result, and `footer_counts` that result for `scan`.
    """
    footer_counts = count_rows_by_file(scan) if footer_counts is None else footer_counts
    return (
        _create_files_df(scan.sparkSession, list_source_files(scan))
        .join(
            footer_counts.select("source_file", col("n_rows").alias("footer_rows")),
            "source_file",
            "left",
        )
        .join(_count_decoded_rows(read_df), "source_file", "left")
        .fillna(0, ["read_rows"])
        .withColumn("is_whole", col("read_rows").eqNullSafe(col("footer_rows")))
    )


def count_rows_by_file(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows (`n_rows`) by `source_file` and any additional `group_cols`."""
    return df.groupBy("source_file", *group_cols).agg(count("*").alias("n_rows"))


def with_source_file(scan: DataFrame) -> DataFrame:
    """Add a `source_file` column with each row's input file path."""
    return scan.withColumn("source_file", col("_metadata.file_path"))


def list_source_files(df: DataFrame) -> set[str]:
    """Return a scan's input files, normalized to match `source_file` (`scheme:/` instead of `scheme:///`)."""
    return {uri.replace(":///", ":/", 1) for uri in df.inputFiles()}


def rename_sources(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Replace each row's `source_file` with its value in `mapping`."""
    mapping_df = _create_files_df(
        df.sparkSession, list(mapping), new_name=list(mapping.values())
    )
    joined_df = df.join(broadcast(mapping_df), "source_file", "left")
    return joined_df.withColumn("source_file", col("new_name")).select(df.columns)


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Escape `path`, adding a wildcard to bypass any streaming sink log, which would hide other writers' files."""
    has_sink_log = folders.is_folder(spark, path) and folders.exists(
        spark, f"{path}/_spark_metadata"
    )
    return folders.escape_glob_path(path) + ("/[^_.]*" if has_sink_log else "")


def _detect_timestamp_columns(
    spark: SparkSession, paths: list[str], **options
) -> list[str]:
    """Return the timestamp column names if Spark infers a timestamp type in all files, otherwise an empty list."""
    try:
        dtypes = dict(
            spark.read.options(mergeSchema=True, ignoreCorruptFiles=False, **options)
            .parquet(*paths)
            .dtypes
        )
    except JOB_ERRORS:
        return []
    ts_cols = [name for name in _TIMESTAMP_COLUMN_NAMES if name in dtypes]
    return (
        ts_cols if all(dtypes[name].startswith("timestamp") for name in ts_cols) else []
    )


def _scan(
    spark: SparkSession,
    paths: Iterable[str],
    strict: bool,
    ts_cols: Sequence[str],
    ts_type: str,
    **options,
) -> DataFrame:
    base_schema = (
        "seq bigint, symbol string, price double, volume double, event_time bigint"
    )
    empty_df = schemas.empty_dataframe(
        spark, f"{base_schema}, ts {ts_type}, source_file string"
    )
    if not (paths := list(paths)):
        return empty_df
    reader = spark.read.schema(
        ", ".join([base_schema, *(f"{name} {ts_type}" for name in ts_cols)])
    )
    df = with_source_file(
        reader.options(ignoreCorruptFiles=not strict, **options).parquet(*paths)
    )
    return df.withColumn("ts", coalesce(*ts_cols)).select(empty_df.columns)


def _count_decoded_rows(df: DataFrame) -> DataFrame:
    """Compute `read_rows` per file from rows or `count_rows_by_file` output. Hashing forces decoding of all columns."""
    read_rows = F.sum("n_rows") if "n_rows" in df.columns else count("*")
    read_counts = df.groupBy("source_file").agg(
        read_rows.alias("read_rows"), F.max(F.hash(*df.columns)).alias("hash")
    )
    return read_counts.where("hash IS NOT NULL").drop("hash")


def _create_files_df(
    spark: SparkSession, files: Collection[str], **extra_cols: Collection[str]
) -> DataFrame:
    columns = {"source_file": files, **extra_cols}
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def _uri_to_literal_path(uri: str) -> str:
    return folders.escape_glob_path(unquote(uri))
