"""Cross-symbol metrics: dashboards, rankings, market breadth and correlations."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    max_by,
    min_by,
    product,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from ticklake.functions.amounts import has_multiple_values
from ticklake.functions.clock import HOUR, timestamp_literal, utc_day
from ticklake.operators.lookup import join_lookup
from ticklake.operators.series import close_changes
from ticklake.operators.symbols import filter_symbols
from ticklake.operators.ticks import tick_order, filter_valid_trades

INDEX_BASE = 100
MIN_SHARED_HOURS = 12


def build_overview(
    watched: DataFrame,
    latest: DataFrame,
    ticks: DataFrame,
    served: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return each watched symbol's latest price, its price one day before `now` and its serving-layer statistics."""
    day_ago_prices = (
        filter_valid_trades(ticks)
        .filter(col("ts") <= timestamp_literal(now - timedelta(days=1)))
        .groupBy("symbol")
        .agg(max_by("price", tick_order()).alias("day_ago_price"))
    )
    return (
        watched.join(latest, "symbol", "left")
        .join(day_ago_prices, "symbol", "left")
        .join(served, "symbol", "left")
        .withColumn("day_ratio", col("price") / col("day_ago_price"))
        .select(
            "symbol",
            "price",
            "day_ago_price",
            "day_ratio",
            "high",
            "low",
            "avg",
            "volatility",
        )
    )


def top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` gainers and losers for each UTC day, ranked by the ratio of last to first price."""
    ratio = col("ratio")
    rank_window = Window.partitionBy("day", "side").orderBy(
        when(ratio > 1, -ratio).otherwise(ratio), "symbol"
    )
    return (
        filter_valid_trades(ticks)
        .groupBy("symbol", utc_day("ts").alias("day"))
        .agg(
            min_by("price", tick_order()).alias("open"),
            max_by("price", tick_order()).alias("close"),
        )
        .withColumn("ratio", col("close") / col("open"))
        .filter(ratio != 1)
        .withColumn("side", when(ratio > 1, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("day", "side", "place", "symbol", "open", "close", "ratio")
    )


def breadth(ticks: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged symbols per hour, and compute an equal-weight market index."""
    close = col("close")
    prev_close = col("prev_close")
    hourly_stats = (
        close_changes(filter_valid_trades(ticks), HOUR, spread=True)
        .groupBy("time")
        .agg(
            count_if(close > prev_close).alias("n_rising"),
            count_if(close < prev_close).alias("n_falling"),
            count_if(close == prev_close).alias("n_flat"),
            avg(close / prev_close).alias("mean_ratio"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per hour for the whole market.
    growth = product("mean_ratio").over(
        Window.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    )
    return hourly_stats.withColumn("index_level", INDEX_BASE * growth)


def betas(ticks: DataFrame, benchmark: str) -> DataFrame:
    """Compute the beta and correlation of each symbol's hourly returns against the `benchmark` symbol."""
    benchmark_returns = _hourly_returns(filter_symbols(ticks, [benchmark])).selectExpr(
        "time", "log_return AS market"
    )
    beta = try_divide(covar_pop("log_return", "market"), var_pop("market"))
    return (
        join_lookup(_hourly_returns(ticks), benchmark_returns, key=["time"])
        .groupBy("symbol")
        .agg(
            count("*").alias("n_hours"),
            when(has_multiple_values("market"), beta).alias("beta"),
            _correlation("log_return", "market"),
        )
        .filter(col("n_hours") >= MIN_SHARED_HOURS)
    )


def top_correlations(ticks: DataFrame, top_n: int = 100) -> DataFrame:
    """Compute correlations of hourly returns for the `top_n` most traded symbols, one row per pair.

    Each hour has at most `top_n` returns, so the self-join cost per hour is bounded regardless of market size.
    """
    most_traded = (
        filter_valid_trades(ticks)
        .groupBy("symbol")
        .count()
        .orderBy(desc("count"), "symbol")
        .take(top_n)
    )
    returns = _hourly_returns(
        filter_symbols(ticks, [row.symbol for row in most_traded])
    )
    returns_a = returns.selectExpr("time", "symbol AS symbol_a", "log_return AS a")
    returns_b = returns.selectExpr("time", "symbol AS symbol_b", "log_return AS b")
    return (
        returns_a.join(returns_b, "time")
        .filter("symbol_a < symbol_b")
        .groupBy("symbol_a", "symbol_b")
        .agg(count("*").alias("n_hours"), _correlation("a", "b"))
        .filter(col("n_hours") >= MIN_SHARED_HOURS)
    )


def _hourly_returns(ticks: DataFrame) -> DataFrame:
    return close_changes(filter_valid_trades(ticks), HOUR, spread=True).select(
        "symbol", "time", "log_return"
    )


def _correlation(x: str, y: str) -> Column:
    pearson = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(has_multiple_values(x) & has_multiple_values(y), pearson).alias(
        "correlation"
    )
