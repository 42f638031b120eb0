"""Technical indicators and price metrics computed per symbol."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_micros,
    when,
)

from ticklake.folders import materialize
from ticklake.functions.clock import HOUR, bucket_start, trunc_div, to_utc_date
from ticklake.functions.labels import candle_direction
from ticklake.operators import ordered
from ticklake.operators.candles import OHLC_COLUMNS, ohlc_buckets, extend_high_low
from ticklake.operators.lookup import join_lookup
from ticklake.operators.series import (
    SeriesBatch,
    bucket_closes,
    repartition_by_symbol,
    close_changes,
    dense_closes,
    symbol_time_window,
    cumulative_window,
    apply_recurrence,
    with_exponential_averages,
)
from ticklake.operators.ticks import TICK_ORDER, filter_valid_trades

_SWING_DTYPE = np.dtype(
    [("time", "i8"), ("kind", "U6"), ("price", "f8"), ("confirmed_time", "i8")]
)


def moving_average_bands(
    ticks: DataFrame, seconds: int, period: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: the SMA of `period` closes, plus and minus `num_std` population standard deviations."""
    rolling_window = symbol_time_window().rowsBetween(1 - period, Window.currentRow)
    band_offset = num_std * col("deviation")
    return (
        dense_closes(filter_valid_trades(ticks), seconds)
        .withColumns(
            {
                "place": row_number().over(symbol_time_window()),
                "sma": avg("close").over(rolling_window),
                "deviation": stddev_pop("close").over(rolling_window),
            }
        )
        .filter(col("place") >= period)
        .withColumns(
            {
                "upper_band": col("sma") + band_offset,
                "lower_band": col("sma") - band_offset,
            }
        )
        .select("symbol", "time", "close", "sma", "upper_band", "lower_band")
    )


def macd(
    ticks: DataFrame, seconds: int, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of closes, their difference (the MACD line) and its signal line."""
    fast_name = f"ema_{fast}"
    slow_name = f"ema_{slow}"
    # An EMA is linear, so the signal line can be computed by smoothing each EMA again and subtracting.
    smoothed = with_exponential_averages(
        dense_closes(filter_valid_trades(ticks), seconds).drop("prev_close"),
        **{fast_name: ("close", 2 / (fast + 1)), slow_name: ("close", 2 / (slow + 1))},
        fast_signal=(fast_name, 2 / (signal + 1)),
        slow_signal=(slow_name, 2 / (signal + 1)),
    )
    return smoothed.withColumns(
        {
            "macd": col(fast_name) - col(slow_name),
            "macd_signal": col("fast_signal") - col("slow_signal"),
        }
    ).drop("fast_signal", "slow_signal")


def relative_strength(ticks: DataFrame, seconds: int, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI), seeded with simple averages over the first `period` changes."""
    price_change = col("close") - col("prev_close")
    row_num = row_number().over(symbol_time_window())
    seeded_cols = {
        name: when(row_num == period, avg(value).over(cumulative_window())).otherwise(
            value
        )
        for name, value in {
            "gain": greatest(price_change, lit(0.0)),
            "loss": greatest(-price_change, lit(0.0)),
        }.items()
    }
    changes = (
        close_changes(filter_valid_trades(ticks), seconds)
        .withColumns({"place": row_num, **seeded_cols})
        .filter(col("place") >= period)
        .select("symbol", "time", *seeded_cols)
    )
    gain, loss = col("avg_gain"), col("avg_loss")
    return with_exponential_averages(
        changes, avg_gain=("gain", 1 / period), avg_loss=("loss", 1 / period)
    ).select(
        "symbol", "time", gain, loss, try_divide(100 * gain, gain + loss).alias("rsi")
    )


def heikin_ashi(ticks: DataFrame, seconds: int) -> DataFrame:
    """Build Heikin-Ashi candles for buckets with trades. Each opens at the midpoint of the previous candle's body."""
    mean_price = (col("open") + col("high") + col("low") + col("close")) / 4
    first_open = (col("open") + col("close")) / 2
    buckets = repartition_by_symbol(
        ohlc_buckets(filter_valid_trades(ticks), seconds)
    ).select(
        "symbol",
        "time",
        "high",
        "low",
        mean_price.alias("close"),
        coalesce(lag(mean_price).over(symbol_time_window()), first_open).alias("pull"),
    )
    return extend_high_low(
        with_exponential_averages(buckets, open=("pull", 0.5))
    ).select("symbol", "time", *OHLC_COLUMNS)


def direction_streaks(ticks: DataFrame, seconds: int) -> DataFrame:
    """Find streaks of consecutive up or down candles. All flat candles in a gap are processed as a single row."""
    direction = col("direction")
    return (
        close_changes(filter_valid_trades(ticks), seconds, reach=1)
        .withColumn(
            "until", coalesce(lead("time").over(symbol_time_window()) - seconds, "time")
        )
        .withColumn("direction", candle_direction(col("prev_close"), col("close")))
        .withColumn("turns", direction != lag(direction).over(symbol_time_window()))
        .withColumn("streak", count_if("turns").over(cumulative_window()))
        .groupBy("symbol", "streak", "direction")
        .agg(
            F.min("time").alias("start_time"),
            F.max("until").alias("end_time"),
            (trunc_div(F.max("until") - F.min("time"), seconds) + 1).alias("n_candles"),
            min_by("prev_close", "time").alias("open"),
            max_by("close", "time").alias("close"),
        )
        .select(
            "symbol",
            "start_time",
            "end_time",
            "direction",
            "n_candles",
            "open",
            "close",
        )
    )


def realized_volatility(ticks: DataFrame, seconds: int) -> DataFrame:
    """Compute realized volatility per UTC day: the square root of the sum of squared bucket-to-bucket log returns."""
    log_return = col("log_return")
    return (
        close_changes(filter_valid_trades(ticks), seconds, spread=True)
        .groupBy("symbol", to_utc_date(col("time")).alias("day"))
        .agg(
            count("*").alias("n_returns"),
            sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            F.max(F.abs(log_return)).alias("max_abs_return"),
        )
    )


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown at trade level, choosing the earliest on ties.

    Hourly highs and lows prune most of the history, so only a few hours of trades are shuffled and sorted.
    """
    trades = filter_valid_trades(ticks).select(
        "symbol", "ts", "seq", "price", bucket_start("ts", HOUR).alias("time")
    )
    candidates = materialize(
        join_lookup(
            trades, _find_drawdown_candidate_hours(trades), key=["symbol", "time"]
        ).drop("time")
    )
    # Negate the timestamp so that the running max picks the earliest trade on price ties.
    peak_key = struct("price", (-unix_micros("ts")).alias("earliness"))
    drawdown_key = struct(
        (col("price") / col("peak.price")).alias("ratio"), "ts", "seq", "price", "peak"
    )
    return (
        ordered.scan_in_order(
            candidates, TICK_ORDER, peak=ordered.running_max(peak_key)
        )
        .groupBy("symbol")
        .agg(F.min(drawdown_key).alias("deepest"))
        .selectExpr(
            "symbol",
            "timestamp_micros(-deepest.peak.earliness) AS peak_ts",
            "deepest.peak.price AS peak_price",
            "deepest.ts AS trough_ts",
            "deepest.price AS trough_price",
            "1 - deepest.ratio AS drawdown",
        )
    )


def _find_drawdown_candidate_hours(trades: DataFrame) -> DataFrame:
    """Return the hours that may contain a symbol's maximum drawdown trough, plus the hours of the preceding peaks.

    An hour's low always follows the peak of earlier hours, which gives a lower bound on its drawdown. It may also
    follow the hour's own high, which gives an upper bound. An hour is pruned if its upper bound is less than the
    symbol's largest lower bound.
    """
    preceding_window = symbol_time_window().rowsBetween(Window.unboundedPreceding, -1)
    full_window = symbol_time_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    low, peak = col("low"), col("peak")
    return (
        trades.groupBy("symbol", "time")
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
        .withColumn(
            "peak",
            F.max(struct("high", (-col("time")).alias("earliness"))).over(
                preceding_window
            ),
        )
        .withColumn(
            "certain", least(F.min(low / peak["high"]).over(full_window), lit(1.0))
        )
        .filter(low / greatest(peak["high"], "high") <= col("certain"))
        .select("symbol", explode(array("time", -peak["earliness"])).alias("time"))
        .distinct()
    )


class _SwingFinder:
    """Detect swing points in one symbol's closes, tracking the current extreme until a reversal confirms it."""

    def __init__(self, min_reversal: float):
        self._fall = 1 - min_reversal
        self._rise = 1 + min_reversal
        self._seeking = "peak"
        self._time = 0
        self._price = -math.inf

    def __call__(self, batch: SeriesBatch) -> SeriesBatch:
        confirmed_swings = []
        for time, close in zip(batch["time"].tolist(), batch["close"].tolist()):
            if self._seeking == "peak":
                is_new_extreme = close > self._price
                is_reversal = close <= self._fall * self._price
            else:
                is_new_extreme = close < self._price
                is_reversal = close >= self._rise * self._price
            if is_reversal:
                confirmed_swings.append((self._time, self._seeking, self._price, time))
                self._seeking = "trough" if self._seeking == "peak" else "peak"
            if is_new_extreme or is_reversal:
                self._time, self._price = time, close
        swings = np.array(confirmed_swings, dtype=_SWING_DTYPE)
        return {name: swings[name] for name in _SWING_DTYPE.names}


def swing_points(
    ticks: DataFrame, seconds: int, min_reversal: float = 0.02
) -> DataFrame:
    """Find alternating peaks and troughs in bucket closes, confirmed by a relative move of at least `min_reversal`."""
    return apply_recurrence(
        repartition_by_symbol(bucket_closes(filter_valid_trades(ticks), seconds)),
        lambda: _SwingFinder(min_reversal),
        "time bigint, kind string, price double, confirmed_time bigint",
    )


def breakout_backtest(
    ticks: DataFrame,
    seconds: int,
    lookbacks: Sequence[int] = (10, 20, 50),
    fee: float = 0.001,
) -> DataFrame:
    """Backtest a breakout strategy for each symbol and lookback.

    The strategy buys on a close above all closes in the lookback window and sells on a close below all of them.
    Equity starts at 1, each order fills at the close and costs `fee`, and open positions are not sold at the end.
    `hold_ratio` is the buy-and-hold baseline. The position depends only on the latest signal, so window functions
    can compute it without a loop.
    """
    close = col("close")
    window = symbol_time_window()

    def build_signal(lookback: int) -> Column:
        lookback_window = window.rowsBetween(-lookback, -1)
        is_buy = when(close > F.max(close).over(lookback_window), True).when(
            close < F.min(close).over(lookback_window), False
        )
        return struct(
            lit(lookback).alias("lookback"),
            when(row_number().over(window) > lookback, is_buy).alias("buys"),
        )

    # Later steps only need the signal rows and each symbol's last close.
    events = (
        repartition_by_symbol(bucket_closes(filter_valid_trades(ticks), seconds))
        .withColumns(
            {
                "signals": array(*map(build_signal, lookbacks)),
                "hold_ratio": close / first(close).over(cumulative_window()),
            }
        )
        .withColumn("is_last", lead("time").over(window).isNull())
        .select("symbol", "time", "close", "hold_ratio", "is_last", inline("signals"))
        .filter("buys IS NOT NULL OR is_last")
    )
    backtest_window = Window.partitionBy("symbol", "lookback").orderBy("time")
    in_position = col("held")
    is_order = col("buys") != col("held")
    entry_price = last(when(is_order & ~in_position, close), ignorenulls=True).over(
        backtest_window
    )
    growth = product(
        when(in_position & (is_order | col("is_last")), close / col("bought_at"))
    )
    return (
        events.withColumn(
            "held", coalesce(lag("buys").over(backtest_window), lit(False))
        )
        .withColumn("bought_at", entry_price)
        .groupBy("symbol", "lookback")
        .agg(
            count_if(is_order).alias("n_orders"),
            count_if(is_order & in_position & (close > col("bought_at"))).alias(
                "n_wins"
            ),
            (
                coalesce(growth, lit(1.0)) * F.pow(lit(1 - fee), count_if(is_order))
            ).alias("final_equity"),
            max_by("hold_ratio", "time").alias("hold_ratio"),
        )
    )
