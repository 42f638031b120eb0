"""Train a model on the lake's history and save its evaluation metrics."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ticklake.functions.clock import timestamp_literal
from ticklake.operators import models
from ticklake.sources.lake import Lake

log = logging.getLogger(__name__)

DIRECTION_ERRORS_PATH = "reports/direction_errors"


def forecast_direction(lake: Lake, split_time: datetime) -> DataFrame:
    """Train a next-hour price direction model on streamed trades before `split_time` and score the later hours.

    The mean squared errors, `error` and `baseline_error`, are saved to `DIRECTION_ERRORS_PATH`. They are also attached
    as metadata on the `p_up` column, so they stay with the scores wherever those are written.
    """
    forecast = models.forecast_direction(
        lake.bronze.read().filter(col("seq").isNotNull()), split_time
    )
    metrics = {"error": forecast.error, "baseline_error": forecast.baseline_error}
    metric_columns = (
        lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    lake.save(
        DIRECTION_ERRORS_PATH,
        lake.spark.range(1, numPartitions=1).select(
            timestamp_literal(split_time).alias("split"), *metric_columns
        ),
    )
    log.info("held-out mean squared error: model %s, baseline %s", *metrics.values())
    return forecast.scored.withMetadata("p_up", metrics)
