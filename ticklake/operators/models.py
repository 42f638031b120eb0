"""Models trained on trading history. Predictive models are evaluated on a chronological train/test split."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    greatest,
    lag,
    lead,
    lit,
    log,
    median,
    nullif,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from ticklake.folders import materialize
from ticklake.functions.amounts import has_multiple_values
from ticklake.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    bucket_start,
    epoch_ms,
    floor_to,
)
from ticklake.operators.candles import ohlc_buckets
from ticklake.operators.series import close_changes, symbol_time_window
from ticklake.operators.ticks import filter_valid_trades
from ticklake.session import JobThreadPool

TRADING_STYLE_FEATURES = ("log_trades", "active_share", "spread")

# Scale factors that convert the median and mean absolute deviations to a standard deviation, assuming normality.
MEDIAN_DEVIATION_SCALE = 1.4826
MEAN_DEVIATION_SCALE = 1.2533


@dataclass(frozen=True)
class DirectionForecast:
    """Scored test examples, with the test mean squared error of the model and of the baseline.

    The baseline predicts the fraction of up hours in the training set, conditioned on the previous hour's direction.
    """

    scored: DataFrame
    error: float | None
    baseline_error: float | None


def build_direction_examples(ticks: DataFrame) -> DataFrame:
    """Build a labelled example for each hour whose current and next price directions are known.

    `features` has no look-ahead, and each feature is bounded to [-1, 1] so a bad price cannot dominate the fit.
    """
    close = col("close")
    window = symbol_time_window()
    prev_close = lag(close).over(window)
    next_close = lead(close).over(window)
    features = array(
        when(close >= prev_close, 1.0).otherwise(-1.0),
        (close == prev_close).cast("double"),
        coalesce(signum(prev_close - lag(close, 2).over(window)), lit(0.0)),
        coalesce(try_divide(close - col("mean"), col("high") - col("low")), lit(0.0)),
    )
    return (
        ohlc_buckets(filter_valid_trades(ticks), HOUR, mean=avg("price"))
        .select(
            "symbol",
            "time",
            (close >= prev_close).alias("is_up"),
            (next_close >= close).alias("next_up"),
            features.alias("features"),
            (lead("time").over(window) - lag("time").over(window)).alias("reach"),
        )
        .filter(col("reach") == 2 * HOUR)
        .drop("reach")
    )


def forecast_direction(ticks: DataFrame, split_time: datetime) -> DirectionForecast:
    """Fit one logistic regression on examples with labels known by `split_time`, and predict `p_up` for the rest."""
    examples = materialize(build_direction_examples(ticks)).withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("next_up").cast("double"),
        }
    )
    is_train = (col("time") + 2 * HOUR) * 1000 <= epoch_ms(split_time)
    train_examples = examples.filter(is_train)
    test_examples = examples.filter(~is_train)
    label, is_up = col("label"), col("is_up")
    base_rate, rate_after_up, rate_after_down = train_examples.agg(
        avg(label), avg(when(is_up, label)), avg(when(~is_up, label))
    ).first()
    baseline = coalesce(
        when(is_up, rate_after_up).otherwise(rate_after_down), lit(base_rate), lit(0.5)
    )
    if base_rate in (None, 0.0, 1.0):
        scored = test_examples.withColumn("p_up", baseline)
    else:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_examples)
        scored = model.transform(test_examples).withColumn(
            "p_up", vector_to_array("probability")[1]
        )
    errors = scored.agg(
        avg(F.pow(col("p_up") - label, 2)), avg(F.pow(baseline - label, 2))
    ).first()
    return DirectionForecast(
        scored.select("symbol", "time", "is_up", "next_up", "p_up"), *errors
    )


def fit_volatility_regressions(
    ticks: DataFrame, split_time: datetime, min_examples: int = 24
) -> DataFrame:
    """Fit a per-symbol OLS regression of next-hour volatility on current volatility, and report its test RMSE.

    Hourly volatility is the sum of the four absolute quarter-hour returns. The coefficients and the RMSE have
    closed forms in terms of means and covariances, so one aggregation fits and evaluates all symbols.
    """
    examples = (
        close_changes(filter_valid_trades(ticks), QUARTER_HOUR)
        .groupBy("symbol", floor_to(col("time"), HOUR).alias("time"))
        .agg(F.sum(F.abs("log_return")).alias("x"), count("*").alias("n_returns"))
        .filter(col("n_returns") == HOUR // QUARTER_HOUR)
        .withColumn("y", lead("x").over(symbol_time_window()))
        .filter(col("y").isNotNull())
    )
    is_train = (col("time") + HOUR) * 1000 < epoch_ms(split_time)
    train = col("train")
    test = col("test")
    slope = col("slope")
    bias = test["mean_y"] - col("intercept") - slope * test["mean_x"]
    residual_variance = (
        test["var_y"] - 2 * slope * test["covariance"] + slope * slope * test["var_x"]
    )
    return (
        examples.groupBy("symbol")
        .agg(_moments(is_train).alias("train"), _moments(~is_train).alias("test"))
        .filter(train["x_varies"] & (train["n"] >= min_examples))
        .withColumn("slope", try_divide(train["covariance"], train["var_x"]))
        .withColumn("intercept", train["mean_y"] - slope * train["mean_x"])
        .withColumn(
            "test_rmse", sqrt(bias * bias + greatest(residual_variance, lit(0.0)))
        )
        .selectExpr(
            "symbol",
            "train.n AS n_train",
            "test.n AS n_test",
            "intercept",
            "slope",
            "test_rmse",
        )
    )


def _moments(condition: Column) -> Column:
    """Aggregate the count, means, variances and covariance of `x` and `y` over rows matching `condition`."""
    x = when(condition, col("x"))
    y = when(condition, col("y"))
    return struct(
        count(x).alias("n"),
        has_multiple_values(x).alias("x_varies"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        var_pop(x).alias("var_x"),
        var_pop(y).alias("var_y"),
        covar_pop(x, y).alias("covariance"),
    )


def compute_trading_style_features(ticks: DataFrame, min_trades: int = 10) -> DataFrame:
    """Compute trade count, activity and price dispersion features for symbols with at least `min_trades` trades."""
    lifetime_hours = (F.max("hour") - F.min("hour")) / HOUR + 1
    return (
        filter_valid_trades(ticks)
        .withColumn("hour", bucket_start("ts", HOUR))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_trades"),
            (count_distinct("hour") / lifetime_hours).alias("active_share"),
            when(has_multiple_values("price"), stddev_pop("price") / avg("price"))
            .otherwise(0.0)
            .alias("spread"),
        )
        .filter(col("n_trades") >= min_trades)
        .withColumn("log_trades", log("n_trades"))
        .select("symbol", *TRADING_STYLE_FEATURES)
    )


def cluster_styles(
    styles: DataFrame, n_clusters: int = 5, n_init: int = 8
) -> DataFrame:
    """Add `cluster_id` from the lowest-cost of `n_init` k-means runs on the standardised trading style features."""
    styles = materialize(styles)
    stats = styles.agg(
        *(
            struct(avg(name), when(has_multiple_values(name), stddev_pop(name)))
            for name in TRADING_STYLE_FEATURES
        )
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(TRADING_STYLE_FEATURES, stats)
        if stddev
    ]
    if not standardised:
        return styles.withColumn("cluster_id", lit(0))
    feature_vectors = styles.withColumn(
        "features", array_to_vector(array(*standardised))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, seed=seed, tol=1e-2, predictionCol="cluster_id"
        ).fit(feature_vectors)

    with JobThreadPool(styles.sparkSession) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(n_init)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(feature_vectors).drop("features")


def score_hourly_anomalies(
    silver: DataFrame, threshold: float = 6.0, min_hours: int = 24
) -> DataFrame:
    """Score each traded hour using per-symbol robust z-scores of its return, range and volume.

    The z-scores use the median and a robust standard deviation, so anomalies do not distort the baseline.
    `score` is the largest of the three deviations and `cause` names its metric. Ranges and volumes are compared
    on a log scale, which excludes the zeros of thinly traded symbols. The range check is one-sided, so a narrow
    range is never an anomaly. Symbols with fewer than `min_hours` hours have no reliable baseline and are
    returned with null scores.
    """
    window = symbol_time_window()
    elapsed_hours = coalesce((col("time") - lag("time").over(window)) / HOUR, lit(1.0))
    prev_close = coalesce(lag("close").over(window), col("open"))
    hourly = ohlc_buckets(
        filter_valid_trades(silver).withColumn("seq", lit(0)),
        HOUR,
        volume=F.sum("volume"),
    ).select(
        "symbol",
        "time",
        # Scale a return that spans a gap to its one-hour equivalent.
        (log(col("close") / prev_close) / sqrt(elapsed_hours)).alias("log_return"),
        log(col("high") / col("low")).alias("log_range"),
        "volume",
        count("*").over(Window.partitionBy("symbol")).alias("n_hours"),
    )
    scored = _with_robust_scores(
        hourly,
        return_z=col("log_return"),
        range_z=log("log_range"),
        volume_z=log("volume"),
    )
    z_scores = {
        name: when(col("n_hours") >= min_hours, col(name))
        for name in ("return_z", "range_z", "volume_z")
    }
    scored = scored.withColumns(z_scores).drop("n_hours")
    deviations = {
        "return": F.abs("return_z"),
        "range": col("range_z"),
        "volume": F.abs("volume_z"),
    }
    score = greatest(*deviations.values())
    cause = coalesce(
        *(when(deviation == score, name) for name, deviation in deviations.items())
    )
    return scored.withColumns(
        {"score": score, "cause": cause, "is_unusual": score >= threshold}
    )


def _with_robust_scores(hourly: DataFrame, **metrics: Column) -> DataFrame:
    """Add a per-symbol robust z-score for each metric, or 0 where the metric is null or constant."""
    symbol_window = Window.partitionBy("symbol")

    def robust_z_score(name: str) -> Column:
        scaled_mad = nullif(
            MEDIAN_DEVIATION_SCALE * median(F.abs(name)).over(symbol_window), lit(0.0)
        )
        robust_stddev = coalesce(
            scaled_mad, MEAN_DEVIATION_SCALE * avg(F.abs(name)).over(symbol_window)
        )
        return coalesce(try_divide(name, robust_stddev), lit(0.0))

    centred = hourly.withColumns(
        {
            name: value - median(value).over(symbol_window)
            for name, value in metrics.items()
        }
    )
    return centred.withColumns({name: robust_z_score(name) for name in metrics})
