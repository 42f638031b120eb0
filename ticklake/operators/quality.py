"""Data quality checks for invalid, late and missing data, and for rows dropped by deduplication."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    timestamp_seconds,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
)

from ticklake.folders import materialize
from ticklake.functions.amounts import finite
from ticklake.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    trunc_div,
    date_label,
    utc_day,
)
from ticklake.operators import ordered
from ticklake.operators.activity import activity_spans
from ticklake.operators.series import symbol_time_window
from ticklake.operators.stats import approx_quantiles, latest_gold_row
from ticklake.operators.ticks import (
    TICK_ORDER,
    arrival_order,
    nullify_non_finite_amounts,
    high_water_marks,
    tick_order,
    filter_timestamped_ticks,
    filter_valid_trades,
)
from ticklake.session import get_shuffle_partitions

LATENESS_LEVELS_MS = {
    "n_late": 0,
    "over_10s": 10_000,
    "over_15m": 900_000,
    "over_1d": 86_400_000,
}
LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# A HyperLogLog sketch with 2**13 registers estimates distinct counts with a standard error of about 1.2%.
_SKETCH_BITS = 13


def origin_summary(bronze: DataFrame) -> DataFrame:
    """Return the row count, time range and price range for each symbol and origin."""
    price = finite(col("price"))
    return bronze.groupBy("symbol", "origin").agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    )


def history_coverage(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return row counts and the time range for each watchlist symbol. Counts are 0 for symbols with no ticks."""
    coverage = ticks.groupBy("symbol").agg(
        count("*").alias("n_rows"),
        count_if(col("event_time").isNull()).alias("no_event_time"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return watchlist.join(coverage, "symbol", "left").fillna(
        0, ["n_rows", "no_event_time"]
    )


def compaction_counts(ticks: DataFrame) -> DataFrame:
    """Count rows before and after deduplication, and how many of the dropped rows are exact duplicates."""
    is_duplicate = _matches_previous_row("ts")
    is_exact_duplicate = _matches_previous_row("ts", "price", "volume")
    return (
        ordered.with_previous(
            nullify_non_finite_amounts(ticks), ["ts", "price", "volume", "seq"]
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("raw_rows"),
            count_if(~is_duplicate).alias("clean_rows"),
            count_if(is_exact_duplicate).alias("repeats"),
            count_if(is_duplicate & ~is_exact_duplicate).alias("collapsed_trades"),
        )
    )


def _matches_previous_row(*columns: str) -> Column:
    return ordered.null_safe_equals(col("previous"), columns)


def estimate_silver_size(ticks: DataFrame) -> DataFrame:
    """Count rows and estimate distinct timestamps per symbol. Only one HLL sketch per symbol is shuffled."""
    approx_distinct_ts = hll_sketch_estimate(
        hll_sketch_agg(unix_micros("ts"), _SKETCH_BITS)
    )
    has_null_ts = (count("ts") < count("*")).cast("bigint")
    return ticks.groupBy("symbol").agg(
        count("*").alias("raw_rows"),
        (least(approx_distinct_ts, count("ts")) + has_null_ts).alias("est_clean_rows"),
    )


def quality_profile(ticks: DataFrame) -> DataFrame:
    """Count data quality issues per symbol and UTC day. Rows with no timestamp are grouped under a null day."""
    price, volume = col("price"), col("volume")
    is_first_in_minute = ~bucket_start("previous.ts", MINUTE).eqNullSafe(
        bucket_start("ts", MINUTE)
    )
    return (
        ordered.with_previous(nullify_non_finite_amounts(ticks), TICK_ORDER)
        .groupBy("symbol", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(price.isNull()).alias("no_price"),
            count_if(price <= 0).alias("nonpositive_price"),
            count_if(volume.isNull() | (volume < 0)).alias("bad_volume"),
            count_if(_matches_previous_row("ts")).alias("repeated_ts"),
            count_if(is_first_in_minute).alias("active_minutes"),
        )
    )


def find_history_gaps(ticks: DataFrame, min_seconds: int = 180) -> DataFrame:
    """Find gaps of at least `min_seconds` between a symbol's consecutive ticks.

    Such a gap cannot fit inside a `min_seconds` bucket, so only each bucket's first and last ticks are compared.
    """
    gap_micros = unix_micros("gap_end") - unix_micros("gap_start")
    elapsed_minutes = trunc_div(
        bucket_start("gap_end", MINUTE) - bucket_start("gap_start", MINUTE), MINUTE
    )
    return (
        activity_spans(ticks, min_seconds)
        .select(
            "symbol",
            lag("last_ts").over(symbol_time_window()).alias("gap_start"),
            col("first_ts").alias("gap_end"),
        )
        .filter(gap_micros >= min_seconds * MICROS_PER_SECOND)
        .withColumn("missing_minutes", elapsed_minutes - 1)
    )


def find_feed_outages(ticks: DataFrame, min_seconds: int = 10 * MINUTE) -> DataFrame:
    """Find gaps of at least `min_seconds` with no ticks for any symbol."""
    spans = materialize(
        activity_spans(ticks.withColumn("symbol", lit("any")), min_seconds)
    )
    outage_micros = unix_micros("outage_end") - unix_micros("outage_start")
    return (
        ordered.with_previous(spans, ["last_ts"])
        .selectExpr("previous.last_ts AS outage_start", "first_ts AS outage_end")
        .withColumn("seconds", outage_micros / MICROS_PER_SECOND)
        .filter(col("seconds") >= min_seconds)
    )


def dedup_effect(ticks: DataFrame, seconds: int) -> DataFrame:
    """Find the buckets whose high, low or close differs between raw and deduplicated ticks.

    Each timestamp belongs to one bucket, so a single shuffle by bucket handles both deduplication and comparison.
    Ticks in skewed partitions use two shuffles instead, by timestamp and then by bucket, with map-side aggregation
    before each. An initial pass over the symbols and timestamps detects the skew.
    """
    timestamped = filter_timestamped_ticks(ticks).select("symbol", *TICK_ORDER, "price")
    bucket = bucket_start("ts", seconds)
    is_skewed = _in_skewed_partition(timestamped, bucket)
    # Sort descending so that ties on `seq` resolve to the same tick as `min_by`.
    is_first = (
        lead("ts")
        .over(Window.partitionBy("time", "symbol", "ts").orderBy(desc("seq")))
        .isNull()
    )
    price = col("price")
    unskewed_prices = (
        timestamped.filter(~is_skewed)
        .repartition("symbol", bucket)
        .withColumn("time", bucket)
        .withColumn("kept", when(is_first, price))
        .withColumns({"high": price, "low": price, "last": price})
    )
    skewed_prices = (
        timestamped.filter(is_skewed)
        .groupBy("symbol", "ts")
        .agg(
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            _last_non_null("price", arrival_order()).alias("last"),
            min_by("price", arrival_order()).alias("kept"),
        )
        .withColumn("time", bucket)
    )
    return _find_differing_buckets(unskewed_prices, tick_order()).union(
        _find_differing_buckets(skewed_prices, col("ts"))
    )


def _in_skewed_partition(ticks: DataFrame, bucket: Column) -> Column:
    """Check whether a shuffle by symbol and `bucket` would put a tick in a partition worth pre-aggregating.

    A partition qualifies if its tick count exceeds twice the mean partition size or twice its distinct timestamps.
    """
    n_partitions = get_shuffle_partitions(ticks.sparkSession)
    partition_id = pmod(F.hash("symbol", bucket), lit(n_partitions))
    distinct_count = approx_count_distinct(xxhash64("symbol", "ts"), rsd=0.1)
    partition_stats = (
        ticks.groupBy(partition_id).agg(count("*"), distinct_count).collect()
    )
    mean_size = sum(n_ticks for _, n_ticks, _ in partition_stats) / n_partitions
    skewed_ids = [
        index
        for index, n_ticks, n_distinct in partition_stats
        if n_ticks > 2 * min(mean_size, n_distinct)
    ]
    return (
        partition_id.isin(skewed_ids)
        if len(skewed_ids) < len(partition_stats)
        else lit(True)
    )


def _find_differing_buckets(prices: DataFrame, order: Column) -> DataFrame:
    """Aggregate per-tick or per-timestamp prices, returning buckets where raw and deduplicated (`kept`) values differ."""
    buckets = prices.groupBy("time", "symbol").agg(
        F.max("high").alias("bronze_high"),
        F.min("low").alias("bronze_low"),
        _last_non_null("last", order).alias("bronze_close"),
        F.max("kept").alias("silver_high"),
        F.min("kept").alias("silver_low"),
        _last_non_null("kept", col("ts")).alias("silver_close"),
    )
    return buckets.select("symbol", *buckets.drop("symbol").columns).filter(
        "NOT (bronze_high <=> silver_high AND bronze_low <=> silver_low AND bronze_close <=> silver_close)"
    )


def _last_non_null(column: str, order: Column) -> Column:
    return max_by(column, when(col(column).isNotNull(), order))


def lateness_report(ticks: DataFrame) -> DataFrame:
    """Report late-arriving ticks per symbol, measuring lateness against the running maximum event time."""
    events = ticks.filter(col("event_time").isNotNull()).select(
        "symbol", "seq", "event_time"
    )
    with_max_time = ordered.scan_in_order(
        events,
        ["seq"],
        at_most=ticks.count(),
        newest=ordered.running_max(col("event_time")),
    )
    lateness = col("newest") - col("event_time")
    return with_max_time.groupBy("symbol").agg(
        count("*").alias("n_ticks"),
        *(
            count_if(lateness > threshold).alias(name)
            for name, threshold in LATENESS_LEVELS_MS.items()
        ),
        F.max(lateness).alias("max_late_ms"),
    )


def publish_lag(quotes: DataFrame) -> DataFrame:
    """Compute approximate percentiles of trade-to-publish latency for each hour of `sent_at`."""
    lags = quotes.select(
        timestamp_seconds(bucket_start("sent_at", HOUR)).alias("hour_start"),
        try_subtract(unix_millis("sent_at"), "event_time").alias("lag"),
    )
    return lags.groupBy("hour_start").agg(
        count("*").alias("n_ticks"),
        F.max("lag").alias("max_lag_ms"),
        *approx_quantiles("lag", LAG_QUANTILES),
    )


def find_price_outliers(
    ticks: DataFrame, radius: int = 5, tolerance: float = 0.03
) -> DataFrame:
    """Find trades whose relative deviation from the centred rolling median price exceeds `tolerance`.

    The window covers the trade and `radius` trades on each side. Most trades are evaluated within their slice.
    Trades near slice boundaries are regrouped by symbol so that their windows can span adjacent slices.
    """

    def exceeds_tolerance(low: Column, high: Column) -> Column:
        return (col("price") > (1 + tolerance) * low) | (
            col("price") < (1 - tolerance) * high
        )

    median = sort_array("around")[radius]
    # Check the min and max first: this rules out most trades and is cheaper than computing the median.
    is_outlier = exceeds_tolerance(
        array_min("around"), array_max("around")
    ) & exceeds_tolerance(median, median)
    slices = ordered.RangeSlices(filter_valid_trades(ticks), TICK_ORDER)
    windowed_trades = slices.rows().withColumns(
        {
            "around": _neighbouring_prices(slices.window, radius),
            "near_end": ~_has_neighbours(slices.window, 2 * radius),
        }
    )
    boundary_window = Window.partitionBy(
        "symbol", when(~col("near_end"), col("slice"))
    ).orderBy(*TICK_ORDER)
    return (
        windowed_trades.filter(col("near_end") | is_outlier)
        .withColumn(
            "around", coalesce("around", _neighbouring_prices(boundary_window, radius))
        )
        .filter(is_outlier)
        .select("seq", "symbol", "ts", "price", median.alias("local_median"))
    )


def _has_neighbours(window: WindowSpec, radius: int) -> Column:
    return (
        lag("price", radius).over(window).isNotNull()
        & lag("price", -radius).over(window).isNotNull()
    )


def _neighbouring_prices(window: WindowSpec, radius: int) -> Column:
    prices = array(
        *(lag("price", offset).over(window) for offset in range(-radius, radius + 1))
    )
    return when(_has_neighbours(window, radius), prices)


def gold_freshness(gold: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compare the date of each symbol's served statistics with the date of its latest tick.

    A symbol is `shadowed` if a rewritten row for an older date is served instead of a row for a later date.
    """
    gold_dates = gold.groupBy("symbol").agg(
        latest_gold_row()["stat_date"].alias("served_date"),
        F.max("stat_date").alias("newest_date"),
    )
    bronze_dates = high_water_marks(ticks).select(
        "symbol", date_label("last_ts").alias("bronze_date")
    )
    served_date = col("served_date")
    bronze_date = col("bronze_date")
    status = (
        when(bronze_date.isNull(), "no_history")
        .when(served_date.isNull(), "missing")
        .when(served_date < bronze_date, "stale")
        .when(served_date > bronze_date, "ahead")
        .otherwise("current")
    )
    return gold_dates.join(bronze_dates, "symbol", "full").select(
        "symbol",
        served_date,
        bronze_date,
        status.alias("status"),
        coalesce(col("newest_date") > served_date, lit(False)).alias("shadowed"),
    )
