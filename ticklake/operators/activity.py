"""Trading activity per symbol: sessionization, volume aggregates, tick bars and chart downsampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_millis,
    when,
)

from ticklake.functions.clock import HOUR, MICROS_PER_SECOND, bucket_start, trunc_div
from ticklake.operators import ordered
from ticklake.operators.candles import ohlc_buckets
from ticklake.operators.lookup import join_lookup
from ticklake.operators.series import (
    repartition_by_symbol,
    densify_buckets,
    symbol_time_window,
    cumulative_window,
    with_next_time,
)
from ticklake.operators.ticks import TICK_ORDER, filter_valid_trades


def activity_spans(ticks: DataFrame, bucket_seconds: int) -> DataFrame:
    """Return the tick count and the first and last timestamp for each symbol and non-empty time bucket."""
    return (
        ticks.filter(col("ts").isNotNull())
        .groupBy("symbol", bucket_start("ts", bucket_seconds).alias("time"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_ticks"),
        )
    )


def merge_spans(spans: DataFrame, by: str = "time") -> DataFrame:
    """Merge spans grouped by symbol and the `by` column."""
    return spans.groupBy("symbol", by).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_ticks").alias("n_ticks"),
    )


def sessionize(spans: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge spans into sessions, split at gaps over `max_gap_seconds`. The bucket size must not exceed that limit."""
    gap_micros = unix_micros("first_ts") - unix_micros(
        lag("last_ts").over(symbol_time_window())
    )
    with_session_id = spans.withColumn(
        "breaks", gap_micros > max_gap_seconds * MICROS_PER_SECOND
    ).withColumn("session", count_if("breaks").over(cumulative_window()))
    return merge_spans(with_session_id, by="session").drop("session")


def volume_buckets(ticks: DataFrame, bucket_seconds: int) -> DataFrame:
    """Return the trade count, volume and turnover for each symbol and non-empty time bucket."""
    return (
        filter_valid_trades(ticks)
        .groupBy("symbol", bucket_start("ts", bucket_seconds).alias("time"))
        .agg(
            count("*").alias("n_rows"),
            F.sum("volume").alias("volume"),
            F.sum(col("price") * col("volume")).alias("turnover"),
        )
    )


def merge_volumes(buckets: DataFrame) -> DataFrame:
    """Sum volume buckets by symbol and `time`."""
    sums = (F.sum(name).alias(name) for name in ("n_rows", "volume", "turnover"))
    return buckets.groupBy("symbol", "time").agg(*sums)


def with_vwap(buckets: DataFrame) -> DataFrame:
    """Add the volume-weighted average price (VWAP), which is null when volume is zero or null."""
    return buckets.withColumn("vwap", try_divide("turnover", "volume"))


def sliding_vwap(
    buckets: DataFrame, bucket_seconds: int, window_seconds: int
) -> DataFrame:
    """Compute volume and VWAP over sliding windows of `window_seconds` that advance one bucket at a time."""
    window_starts = sequence(
        col("time") - (window_seconds - bucket_seconds),
        col("time"),
        lit(bucket_seconds),
    )
    return with_vwap(
        merge_volumes(buckets.withColumn("time", explode(window_starts)))
    ).select(
        "symbol",
        timestamp_seconds("time").alias("period_start"),
        col("n_rows").alias("n_trades"),
        "volume",
        "vwap",
    )


def rolling_ticker(ticks: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the trade count, volume, high and low over the trailing `hours` for each hour of a symbol's history."""
    hourly_candles = ohlc_buckets(
        filter_valid_trades(ticks), HOUR, volume=F.sum("volume")
    )
    window = symbol_time_window().rowsBetween(1 - hours, Window.currentRow)

    def null_if_filled(name: str):
        return when(~col("filled"), col(name))

    return densify_buckets(
        with_next_time(repartition_by_symbol(hourly_candles)), HOUR
    ).select(
        "symbol",
        "time",
        coalesce(F.sum(null_if_filled("n_rows")).over(window), lit(0)).alias(
            "n_trades"
        ),
        coalesce(F.sum(null_if_filled("volume")).over(window), lit(0.0)).alias(
            "volume"
        ),
        F.max(null_if_filled("high")).over(window).alias("high"),
        F.min(null_if_filled("low")).over(window).alias("low"),
        "close",
    )


def volume_profile(ticks: DataFrame, n_bands: int = 20) -> DataFrame:
    """Aggregate volume by price band, splitting each symbol's traded price range into `n_bands` equal-width bands."""
    trades = filter_valid_trades(ticks).select("symbol", "seq", "price", "volume")
    price_ranges = trades.groupBy("symbol").agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    normalized_price = try_divide(col("price") - col("low"), col("high") - col("low"))
    band = least(
        floor(coalesce(normalized_price, lit(0.0)) * n_bands), lit(n_bands - 1)
    ).cast("int")
    return (
        join_lookup(trades, price_ranges)
        .groupBy("symbol", band.alias("band"))
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            count("*").alias("n_trades"),
            F.sum("volume").alias("volume"),
        )
        .withColumn(
            "volume_share",
            try_divide("volume", F.sum("volume").over(Window.partitionBy("symbol"))),
        )
    )


def tick_count_bars(ticks: DataFrame, bar_size: int = 100) -> DataFrame:
    """Build OHLCV bars of `bar_size` consecutive trades each. A symbol's last bar may be partial."""
    trades = filter_valid_trades(ticks).select("symbol", "ts", "seq", "price", "volume")
    return (
        ordered.scan_in_order(
            trades, TICK_ORDER, at_most=ticks.count(), row_no=ordered.row_number()
        )
        .groupBy("symbol", trunc_div(col("row_no") - 1, bar_size).alias("bar_no"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            min_by("price", "row_no").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            max_by("price", "row_no").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("n_trades"),
        )
    )


def downsample(ticks: DataFrame, width: int = 200) -> DataFrame:
    """Keep the first, last, lowest and highest trade in each of a chart's `width` pixel columns.

    The result renders the same line chart as the full data (the M4 aggregation of Jugel et al., VLDB 2014).
    """
    trades = filter_valid_trades(ticks).select("symbol", "ts", "seq", "price")
    ts_ms = unix_millis("ts")
    time_ranges = trades.groupBy("symbol").agg(
        F.min(ts_ms).alias("first_ms"), F.max(ts_ms).alias("last_ms")
    )
    bucket = trunc_div(
        width * (ts_ms - col("first_ms")), col("last_ms") - col("first_ms") + 1
    ).cast("int")
    trade = struct("ts", "seq", "price")
    lowest, highest = (
        F.min(struct(sort_key.alias("rank"), trade.alias("trade")))["trade"]
        for sort_key in (col("price"), -col("price"))
    )
    return (
        join_lookup(trades, time_ranges)
        .groupBy("symbol", bucket.alias("slot"))
        .agg(
            array_distinct(array(F.min(trade), F.max(trade), lowest, highest)).alias(
                "kept"
            )
        )
        .select("symbol", "slot", inline("kept"))
        .select("seq", "symbol", "slot", "ts", "price")
    )
