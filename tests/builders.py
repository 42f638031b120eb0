"""Helpers for building small test inputs and collecting results as plain Python values."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticklake import schemas
from ticklake.functions.clock import epoch_ms
from ticklake.operators import ordered
from ticklake.sources.snapshot import TABLES

START = datetime(2025, 1, 1, tzinfo=UTC)
START_SECONDS = int(START.timestamp())
DAY = 86_400
NAN, INF = float("nan"), float("inf")


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after `START`."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def ms_at(seconds: float | None) -> int | None:
    """Return `at(seconds)` in epoch milliseconds."""
    return None if seconds is None else epoch_ms(at(seconds))


def make_arrow_table(schema: str, values: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in values],
        arrow_schema,
    )


def make_df(schema: str, values: Iterable[Sequence]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, values), schema
    )


def with_sequence_ids(values: Iterable[Sequence], start: int = 1) -> list[tuple]:
    """Prepend to each row a sequence id that increases in arrival order."""
    return [(seq, *row) for seq, row in enumerate(values, start)]


def tick(
    seconds: float | None,
    price: float | None,
    symbol: str = "A",
    volume: float | None = 1.0,
) -> tuple:
    """Build a Bronze row without `seq`."""
    return symbol, price, volume, ms_at(seconds), at(seconds)


def make_ticks_df(*values: tuple) -> DataFrame:
    """Build a Bronze DataFrame from tuples of `tick` arguments, in arrival order."""
    return make_df(schemas.BRONZE, with_sequence_ids(tick(*args) for args in values))


def backfilled(*values: tuple) -> DataFrame:
    """Build a DataFrame of backfilled rows from tuples of `tick` arguments."""
    return make_ticks_df(*values).drop("seq", "event_time")


def record(
    seconds: float | None,
    price: float | None,
    symbol: str = "A",
    volume: float | None = 1.0,
) -> tuple:
    """Build a topic record without `seq`."""
    payload = json.dumps(
        {
            "symbol": symbol,
            "price": price,
            "volume": volume,
            "event_time": ms_at(seconds),
        }
    )
    return payload.encode(), at(seconds or 0)


def make_records_df(*values: tuple) -> DataFrame:
    """Build a DataFrame of topic records from tuples of `record` arguments, in arrival order."""
    return make_df(
        schemas.TOPIC_RECORD, with_sequence_ids(record(*args) for args in values)
    )


def make_feed_message(seconds: float, price: float, symbol: str = "A") -> tuple:
    """Build a feed message without `seq`."""
    return json.dumps(
        {"data": {"s": symbol, "p": str(price), "q": "1", "T": ms_at(seconds)}}
    ), at(seconds)


def make_page_body(*closes: tuple[float, float]) -> str:
    """Build an exchange response body with one bar per (seconds, close) pair."""
    return json.dumps(
        [
            [ms_at(seconds), "1", "9", "0.5", str(close), "2"]
            for seconds, close in closes
        ]
    )


def pages(*attempts: tuple[str, float, str | None]) -> DataFrame:
    """Build a DataFrame of kline fetch attempts from (symbol, start in seconds, body) tuples, in order."""
    return make_df(
        schemas.KLINE_PAGE,
        with_sequence_ids(
            (symbol, ms_at(start), body) for symbol, start, body in attempts
        ),
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = zip(*(column.to_pylist() for column in table.columns))
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def read_rows_in_file_order(df: DataFrame) -> list[dict]:
    """Read the rows of a DataFrame's Parquet input files, in file path order."""
    files = sorted(unquote(urlsplit(uri).path) for uri in df.inputFiles())
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def collect_ohlc_by_time(candles_df: DataFrame) -> dict[int, tuple]:
    """Collect one symbol's candles as {seconds after `START`: (open, high, low, close)}."""
    ohlc_rows = rows(candles_df, "time", "open", "high", "low", "close")
    assert len({row[0] for row in ohlc_rows}) == len(
        ohlc_rows
    ), "a bucket has two candles"
    return {row[0] - START_SECONDS: row[1:] for row in ohlc_rows}


def write_snapshot(folder: Path, **tables: Iterable[Sequence]) -> Path:
    """Write a snapshot with the given rows and return its folder. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return folder


def get_parquet_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in sorted(Path(folder).rglob("*.parquet"))
    }


def corrupt_last_rows(path: Path) -> bytes:
    """Corrupt the second half of a Parquet file's rows, and return the intact bytes for restoring it."""
    table = pq.ParquetFile(path).read()
    pq.write_table(table, path, row_group_size=len(table) // 2)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    intact_bytes = path.read_bytes()
    footer = pq.read_metadata(path)
    chunk = footer.row_group(1).column(0)
    start = chunk.dictionary_page_offset or chunk.data_page_offset
    end = len(intact_bytes) - footer.serialized_size - 8
    path.write_bytes(
        intact_bytes[:start] + b"\xff" * (end - start) + intact_bytes[end:]
    )
    return intact_bytes


@contextmanager
def settings(values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    conf = SparkSession.active().conf
    previous_values = {key: conf.get(key, None) for key in values}
    for key, value in values.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            conf.unset(key) if value is None else conf.set(key, value)


@contextmanager
def paths_for_large_data() -> Iterator[None]:
    """Force large-data code paths on small inputs: no broadcast joins, and many splits, slices and batches."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with settings(overrides), patch.object(ordered, "ROWS_PER_SLICE", 250):
        yield
