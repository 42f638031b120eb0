"""Parse the exchange's one-minute bars from API response pages, and merge or reconcile them with stored ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    try_variant_get,
    when,
)

from ticklake.functions import strict_json
from ticklake.functions.amounts import parse_amount
from ticklake.functions.barrier import pushdown_barrier
from ticklake.functions.clock import MINUTE, bucket_start, to_event_timestamp
from ticklake.operators.candles import ohlc_buckets
from ticklake.operators.lookup import join_lookup
from ticklake.operators.ordered import dedup_in_order
from ticklake.operators.ticks import (
    nullify_non_finite_amounts,
    filter_valid_trades,
    union_bronze,
)

# Each bar is a JSON array. These are the indices of its open time (epoch ms) and OHLCV values.
OPEN_TIME_INDEX = 0
OHLCV_INDICES = {"open": 1, "high": 2, "low": 3, "close": 4, "volume": 5}


def explode_responses(pages: DataFrame, *amount_cols: str) -> DataFrame:
    """Explode each response into one row per array element, parsing each body only once.

    A response with no elements still yields one row. Each row has the page columns, `is_valid` (whether the
    response is valid JSON), the element index `bar_no`, the open time as `open_ms` and `ts`, and `amount_cols`.
    Amounts that are not finite numbers are null.
    """
    page_cols = [name for name in pages.columns if name != "body"]
    response = col("reply")
    passthrough_cols = [*page_cols, "is_valid", "bar_no"]

    def get_bar_field(index: int, data_type: str):
        return try_variant_get("bar", f"$[{index}]", data_type)

    raw_fields = pushdown_barrier(
        open_ms=strict_json.as_integer(get_bar_field(OPEN_TIME_INDEX, "variant")),
        **{name: get_bar_field(OHLCV_INDICES[name], "string") for name in amount_cols},
    )
    parsed_fields = pushdown_barrier(
        ts=to_event_timestamp(col("open_ms")),
        **{name: parse_amount(col(name)) for name in amount_cols},
    )
    bars = posexplode_outer(strict_json.array_elements(response)).alias("bar_no", "bar")
    return (
        pages.select(*page_cols, strict_json.parse_any(col("body")).alias("reply"))
        .select(
            *page_cols,
            "reply",
            pushdown_barrier(is_valid=strict_json.is_valid(response)),
        )
        .select(*page_cols, "is_valid", bars)
        .select(*passthrough_cols, raw_fields)
        .select(*passthrough_cols, "open_ms", parsed_fields)
    )


def read_bars(
    pages: DataFrame, *amount_cols: str, keep_untimed: bool = False
) -> DataFrame:
    """Return one row per bar with the page columns, `bar_no`, the open time `ts` and `amount_cols`.

    Elements without an integer open time are dropped. Bars whose open time is outside the timestamp range cannot
    be placed in a time series, so they are included only if `keep_untimed` is set.
    """
    is_bar = col("open_ms" if keep_untimed else "ts").isNotNull()
    return (
        explode_responses(pages, *amount_cols)
        .filter(is_bar)
        .drop("is_valid", "open_ms")
    )


def klines_to_ticks(pages: DataFrame, keep_untimed: bool = False) -> DataFrame:
    """Convert each bar to a tick at the bar's open time, with its volume and its close as `price`."""
    return read_bars(
        pages, "close", "volume", keep_untimed=keep_untimed
    ).withColumnRenamed("close", "price")


def deduplicate_bars(
    bars: DataFrame, *value_cols: str, page_order: str = "attempt_id"
) -> DataFrame:
    """Deduplicate bars by symbol and open time, keeping the first occurrence in the earliest page."""
    first_bar = F.min(struct(page_order, "bar_no", *value_cols)).alias("first")
    return (
        bars.groupBy("ts", "symbol")
        .agg(first_bar)
        .select("symbol", "ts", *(f"first.{name}" for name in value_cols))
    )


def merge_backfill(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Merge stored ticks and fetched bars into sorted rows, one per symbol and timestamp, preferring stored rows."""
    candidates = union_bronze(
        stored.select(
            "symbol", "ts", "price", "volume", "seq", lit(False).alias("is_fetched")
        ),
        fetched.withColumnRenamed("attempt_id", "seq").withColumn(
            "is_fetched", lit(True)
        ),
    ).withColumn("is_untimed", col("ts").isNull())
    deduplicated = dedup_in_order(
        candidates, ["symbol", "is_untimed", "ts"], ["is_fetched", "seq", "bar_no"]
    )
    origin = when(col("is_fetched"), "fetched").otherwise("stored")
    return nullify_non_finite_amounts(deduplicated).select(
        "symbol", "ts", "price", "volume", origin.alias("origin")
    )


def roll_up_bars(pages: DataFrame, seconds: int) -> DataFrame:
    """Aggregate bars that have all OHLCV values into candles with their true open, high, low and volume."""
    complete_bars = read_bars(pages, *OHLCV_INDICES).dropna(subset=list(OHLCV_INDICES))
    return (
        deduplicate_bars(complete_bars, *OHLCV_INDICES)
        .groupBy("symbol", bucket_start("ts", seconds).alias("time"))
        .agg(
            min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("n_bars"),
        )
    )


def find_gap_fill_bars(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the priced bars that fall in an empty minute between a symbol's first and last stored tick."""
    minute = bucket_start("ts", MINUTE).alias("minute")
    stored_ranges = stored.groupBy("symbol").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    priced_bars = klines_to_ticks(pages).filter(col("price").isNotNull())
    bars_in_range = join_lookup(priced_bars, stored_ranges).filter(
        "first_ts < ts AND ts < last_ts"
    )
    return (
        deduplicate_bars(bars_in_range, "price", "volume")
        .select("*", minute)
        .join(
            stored.select("symbol", minute).distinct(),
            ["minute", "symbol"],
            "left_anti",
        )
        .select("symbol", "ts", "price", "volume")
    )


def reconcile(
    pages: DataFrame, ticks: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare each bar's close with the last ingested trade of its minute, within a relative tolerance."""
    bar_closes = deduplicate_bars(
        read_bars(pages, "close").filter(col("close").isNotNull()), "close"
    ).select(
        "symbol",
        bucket_start("ts", MINUTE).alias("time"),
        col("ts").alias("bar_ts"),
        col("close").alias("bar_close"),
    )
    tick_buckets = ohlc_buckets(filter_valid_trades(ticks), MINUTE)
    status = (
        when(col("close").isNull(), "no_ticks")
        .when(
            F.abs(col("close") - col("bar_close")) <= tolerance * col("bar_close"),
            "match",
        )
        .otherwise("differs")
    )
    return bar_closes.join(tick_buckets, ["time", "symbol"], "left").select(
        "symbol",
        "bar_ts",
        "bar_close",
        col("close").alias("tick_close"),
        coalesce("n_rows", lit(0)).alias("n_trades"),
        status.alias("status"),
    )


def find_revised_bars(pages: DataFrame) -> DataFrame:
    """Return bars whose close or volume differs between the first response (the stored version) and the latest."""
    version = struct("attempt_id", "bar_no", struct("price", "volume").alias("amounts"))
    return (
        klines_to_ticks(pages)
        .groupBy("ts", "symbol")
        .agg(
            count("*").alias("n_fetches"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .filter("NOT first.amounts <=> last.amounts")
        .selectExpr(
            "symbol",
            "ts",
            "n_fetches",
            "first.amounts.price AS first_close",
            "last.amounts.price AS last_close",
            "first.amounts.volume AS first_volume",
            "last.amounts.volume AS last_volume",
        )
    )
