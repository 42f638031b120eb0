"""Price statistics: all-time Gold rows, their serving view, and daily and approximate variants.

Gold's `volatility` is the sample standard deviation of price levels, not of returns.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from ticklake.folders import materialize
from ticklake.functions.amounts import finite, is_finite, is_positive, sample_stddev
from ticklake.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    trunc_div,
    date_label,
    floor_div,
    timestamp_literal,
    utc_day,
)
from ticklake.operators import ordered
from ticklake.operators.lookup import join_lookup
from ticklake.operators.ticks import TICK_ORDER, filter_valid_trades

# The relative rank error of `percentile_approx` is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

PRICE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _price_aggregates() -> list[Column]:
    price = finite(col("price"))
    return [
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        avg(price).alias("avg_price"),
        sample_stddev(price).alias("volatility"),
    ]


def _filter_valid_prices(ticks: DataFrame) -> DataFrame:
    return ticks.filter(col("ts").isNotNull() & is_finite(col("price")))


def running_stats(ticks: DataFrame) -> DataFrame:
    """Compute Gold metrics over raw ticks with a timestamp and a finite price.

    Duplicates are included. Supports batch and streaming input.
    """
    return (
        _filter_valid_prices(ticks)
        .groupBy("symbol")
        .agg(
            date_label(F.max("ts")).alias("stat_date"),
            F.count("*").alias("n_prices"),
            *_price_aggregates(),
        )
    )


def merge_running_stats(parts: DataFrame) -> DataFrame:
    """Merge the partial `running_stats` of a few disjoint sets of ticks into overall statistics."""
    moments = parts.selectExpr(
        "symbol",
        "date(stat_date) AS day",
        "n_prices AS n",
        "high_price AS high",
        "low_price AS low",
        "avg_price AS mean",
        "coalesce(pow(volatility, 2), 0) * (1 - 1 / n_prices) AS variance",
    )
    totals = cumulative_stats(moments).filter("is_latest")
    return totals.select(
        "symbol",
        "stat_date",
        "n_prices",
        "high_price",
        "low_price",
        "avg_price",
        "volatility",
    )


def latest_gold_row() -> Column:
    """Return an aggregate for the most recently written Gold row, which may not have the latest `stat_date`."""
    return F.max(
        struct(
            "updated_at",
            "stat_date",
            "high_price",
            "low_price",
            "avg_price",
            "volatility",
        )
    )


def latest_stats(gold: DataFrame) -> DataFrame:
    """Return the statistics served to users: each symbol's most recently written row, with its `stat_date`."""
    return (
        gold.groupBy("symbol")
        .agg(latest_gold_row().alias("served"))
        .selectExpr(
            "symbol",
            "served.stat_date",
            "served.high_price AS high",
            "served.low_price AS low",
            "served.avg_price AS avg",
            "served.volatility",
        )
    )


def day_moments(silver: DataFrame) -> DataFrame:
    """Compute Gold's partial price aggregates per symbol and UTC day. Rows without a timestamp have a null day."""
    price = finite(col("price"))
    return silver.groupBy("symbol", utc_day("ts").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.count(price).alias("n"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        avg(price).alias("mean"),
        var_pop(price).alias("variance"),
    )


def cumulative_stats(daily_moments: DataFrame) -> DataFrame:
    """Compute cumulative Gold metrics as of the end of each day in `day_moments`.

    A null day is included in every day's totals. `is_latest` flags each symbol's last day.

    Variance uses the pairwise update of Chan, Golub and LeVeque (1983): each day adds its own squared
    deviations and those of its mean from the previous cumulative mean. This avoids catastrophic
    cancellation when the spread is small relative to the price.
    """
    day_window = Window.partitionBy("symbol").orderBy("day")
    prior_window, running_window = (
        day_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    n = col("n")
    mean = col("mean")
    count = col("n_prices")
    totals = daily_moments.withColumns(
        {
            "n_prices": F.sum(n).over(running_window),
            "high_price": F.max("high").over(running_window),
            "low_price": F.min("low").over(running_window),
            "avg_price": try_divide(
                F.sum(n * mean).over(running_window), F.sum(n).over(running_window)
            ),
            "shift": mean
            - try_divide(
                F.sum(n * mean).over(prior_window), F.sum(n).over(prior_window)
            ),
            "is_latest": lead("day").over(day_window).isNull(),
        }
    )
    mean_correction = coalesce(
        F.pow("shift", 2) * try_divide(count - n, count), lit(0.0)
    )
    stddev = sqrt(
        F.sum(n * (col("variance") + mean_correction)).over(running_window)
        / (count - 1)
    )
    volatility = when(col("high_price") > col("low_price"), stddev).when(count > 1, 0.0)
    return (
        totals.withColumns(
            {"stat_date": col("day").cast("string"), "volatility": volatility}
        )
        .filter(col("stat_date").isNotNull())
        .select(
            "stat_date",
            "symbol",
            "n_prices",
            "high_price",
            "low_price",
            "avg_price",
            "volatility",
            "is_latest",
        )
    )


def symbol_stats(daily_moments: DataFrame, updated_at: datetime) -> DataFrame:
    """Build one Gold row per symbol from `day_moments`: all-time metrics labelled with its latest date."""
    latest = (
        cumulative_stats(daily_moments)
        .filter("is_latest")
        .drop("is_latest", "n_prices")
    )
    return latest.withColumn("updated_at", timestamp_literal(updated_at))


def daily_stats(silver: DataFrame) -> DataFrame:
    """Compute price metrics per symbol and UTC day, including the exact median. Reads `silver` twice.

    Spark's exact median buffers a whole group in one task. Instead, a quantile sketch first bounds each
    day's median. The second pass only counts prices outside those bounds and ranks the few inside them.
    """
    prices = _filter_valid_prices(silver).withColumn("day", utc_day("ts"))
    margin = 3 / RANK_ACCURACY
    daily_aggregates = materialize(
        prices.groupBy("symbol", "day").agg(
            F.count("*").alias("n_prices"),
            min_by("price", "ts").alias("open"),
            max_by("price", "ts").alias("close"),
            *_price_aggregates(),
            *approx_quantiles(
                "price", {"floor": 0.5 - margin, "ceiling": 0.5 + margin}
            ),
        )
    )
    price_counts = (
        join_lookup(
            prices,
            daily_aggregates.select("symbol", "day", "floor", "ceiling"),
            key=["symbol", "day"],
        )
        .groupBy(
            "symbol", "day", least(greatest("price", "floor"), "ceiling").alias("level")
        )
        .agg(F.count("*").alias("n"))
    )
    metric_columns = [
        "n_prices",
        "open",
        "close",
        "high_price",
        "low_price",
        "avg_price",
        "median_price",
        "volatility",
    ]
    return daily_aggregates.join(_medians(price_counts), ["symbol", "day"]).select(
        "symbol", "day", *metric_columns
    )


def _medians(price_counts: DataFrame) -> DataFrame:
    price_window = Window.partitionBy("symbol", "day").orderBy("level")
    ranked = price_counts.withColumns(
        {
            "rank": F.sum("n").over(
                price_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "total": F.sum("n").over(
                price_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    lower, upper = (
        F.min(when(col("rank") >= trunc_div(col("total") + offset, 2), col("level")))
        for offset in (1, 2)
    )
    return ranked.groupBy("symbol", "day").agg(
        ((lower + upper) / 2).alias("median_price")
    )


def time_weighted_prices(ticks: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), weighting each trade by the time until the next."""
    day_micros = DAY * MICROS_PER_SECOND
    intervals = ordered.with_previous(
        filter_valid_trades(ticks), [*TICK_ORDER, "price"]
    )
    start = unix_micros("previous.ts")
    end = unix_micros("ts")
    day = col("day")
    overlap_micros = least(end, (day + 1) * day_micros) - greatest(
        start, day * day_micros
    )
    return (
        intervals.filter(start < end)
        .withColumn(
            "day",
            explode(
                sequence(floor_div(start, day_micros), floor_div(end - 1, day_micros))
            ),
        )
        .select("symbol", "day", "previous.price", overlap_micros.alias("micros"))
        .groupBy("symbol", date_from_unix_date(day.cast("int")).alias("day"))
        .agg(
            (F.sum("micros") / MICROS_PER_SECOND).alias("seconds_held"),
            (F.sum(col("price") * col("micros")) / F.sum("micros")).alias("twap"),
        )
    )


def approx_quantiles(column: str, quantiles: dict[str, float]) -> list[Column]:
    """Return aggregates for the named approximate quantiles of a column, all from one mergeable sketch."""
    estimates = percentile_approx(column, list(quantiles.values()), RANK_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def price_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each symbol's finite prices."""
    return (
        ticks.filter(is_finite(col("price")))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_prices"), *approx_quantiles("price", PRICE_QUANTILES)
        )
    )


def find_large_trades(ticks: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Return ticks whose notional value (price * volume) is at or above their symbol's approximate `quantile`."""
    notionals = ticks.filter(
        is_positive(col("price")) & is_positive(col("volume"))
    ).select("seq", "symbol", "ts", (col("price") * col("volume")).alias("worth"))
    thresholds = notionals.groupBy("symbol").agg(
        *approx_quantiles("worth", {"threshold": quantile})
    )
    return (
        join_lookup(notionals, thresholds)
        .filter("worth >= threshold")
        .select(*notionals.columns, "threshold")
    )
