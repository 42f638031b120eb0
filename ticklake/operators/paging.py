"""Plan paginated backfills, select the responses that are safe to ingest, and audit past backfill runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bround,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    struct,
    try_add,
    try_element_at,
    try_variant_get,
    unix_millis,
    when,
)

from ticklake.folders import materialize
from ticklake.functions import strict_json
from ticklake.functions.barrier import pushdown_barrier
from ticklake.functions.clock import MINUTE_MS, trunc_div, epoch_ms
from ticklake.operators.bars import OPEN_TIME_INDEX, deduplicate_bars, explode_responses

# Default backfill start, minimum gap that triggers a backfill, and page size per request.
HISTORY_START = datetime(2025, 1, 1, tzinfo=UTC)
STALE_AFTER_MS = 120_000
BARS_PER_PAGE = 1_000

PAGE_MS = BARS_PER_PAGE * MINUTE_MS


def get_resume_points(
    watchlist: DataFrame,
    high_water_marks: DataFrame,
    now_ms: int,
    history_start: datetime = HISTORY_START,
) -> DataFrame:
    """Return each watchlist symbol's resume point (one minute after its last tick) and staleness."""
    resume_ms = coalesce(
        unix_millis("last_ts") + MINUTE_MS, lit(epoch_ms(history_start))
    )
    gap_ms = now_ms - resume_ms
    is_stale = gap_ms >= STALE_AFTER_MS
    return watchlist.join(high_water_marks, "symbol", "left").select(
        "symbol",
        "last_ts",
        resume_ms.alias("resume_ms"),
        is_stale.alias("stale"),
        when(is_stale, bround(gap_ms / MINUTE_MS).cast("bigint")).alias("gap_minutes"),
    )


def filter_stale_symbols(resume_points: DataFrame) -> DataFrame:
    """Return the resume points of symbols that need a backfill."""
    return resume_points.filter("stale").select("symbol", "resume_ms", "gap_minutes")


def plan_backfill_pages(gaps: DataFrame, now_ms: int) -> DataFrame:
    """Plan page requests that cover each gap exactly. The requests are independent, so they can run in parallel."""
    last_page = trunc_div(now_ms - 1 - col("resume_ms"), PAGE_MS)
    start_ms = col("resume_ms") + col("page_no") * PAGE_MS
    return gaps.withColumn("page_no", explode(sequence(lit(0), last_page))).select(
        "symbol",
        "page_no",
        start_ms.alias("start_ms"),
        least(start_ms + PAGE_MS, lit(now_ms)).alias("end_ms"),
    )


def extract_backfill_ticks(attempts: DataFrame) -> DataFrame:
    """Extract the ticks at or after each symbol's resume point from a page source's fetch attempts.

    Pages after a symbol's first failed page are dropped. Ingesting them would advance the resume point past
    the failure, leaving a gap that no later backfill would fill.
    """
    is_first_in_page = coalesce("bar_no", lit(0)) == 0
    is_in_gap = unix_millis("ts") >= col("resume_ms")
    parsed = materialize(
        explode_responses(attempts, "close", "volume")
        .filter(is_first_in_page | is_in_gap)
        .drop("open_ms")
    )
    response = struct(
        (~col("is_valid")).alias("no_reply"),
        "attempt_id",
        col("bar_no").isNotNull().alias("has_bars"),
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("start_ms")
    accepted_ids = (
        parsed.filter(is_first_in_page)
        .groupBy("symbol", "start_ms")
        .agg(F.min(response).alias("first"))
        .withColumn("is_trusted", bool_and("first.has_bars").over(cumulative_window))
        .filter("is_trusted")
        .select("first.attempt_id")
    )
    new_bars = (
        parsed.filter(is_in_gap)
        .join(accepted_ids, "attempt_id", "left_semi")
        .withColumnRenamed("close", "price")
    )
    return deduplicate_bars(new_bars, "price", "volume", page_order="start_ms").select(
        "symbol", "price", "volume", "ts"
    )


def fetch_reliability(attempts: DataFrame) -> DataFrame:
    """Count failed requests, pages recovered by a retry, and pages that never succeeded, per symbol."""
    has_valid_response = strict_json.is_valid(strict_json.parse_any(col("body")))
    pages = (
        attempts.withColumn("answer_id", when(has_valid_response, col("attempt_id")))
        .groupBy("symbol", "start_ms")
        .agg(
            count("*").alias("n_attempts"),
            count_if(col("answer_id").isNull()).alias("n_failed"),
            (F.min("answer_id") > F.min("attempt_id")).alias("needed_retry"),
        )
    )
    return pages.groupBy("symbol").agg(
        count("*").alias("n_pages"),
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("n_failed").alias("n_failed"),
        count_if("needed_retry").alias("pages_saved"),
        count_if(col("needed_retry").isNull()).alias("pages_lost"),
    )


def trace_cursor_chains(attempts: DataFrame, now_ms: int) -> DataFrame:
    """Trace each recorded backfill from its first page to its last and report its outcome.

    Pages are linked by their cursors. Each iteration joins every unresolved path to the path that starts at
    its endpoint (pointer doubling), so the number of iterations is logarithmic in the longest chain's length.
    """
    links = materialize(_build_page_links(attempts, now_ms))
    link_targets = (
        links.filter("outcome IS NULL")
        .select("symbol", col("reached_ms").alias("start_ms"))
        .distinct()
    )
    paths = links
    while not paths.filter("outcome IS NULL").isEmpty():
        paths = materialize(_apply_pointer_doubling(paths))
    return paths.join(link_targets, ["symbol", "start_ms"], "left_anti").selectExpr(
        "symbol",
        "start_ms",
        "steps + 1 AS n_pages",
        "reached_ms AS last_start_ms",
        "outcome",
    )


def _get_first_responses(attempts: DataFrame, **fields) -> DataFrame:
    """Evaluate `fields` on each page's earliest valid `reply`, falling back to its earliest failed attempt."""
    response_cols = pushdown_barrier(
        no_reply=~strict_json.is_valid(col("reply")), **fields
    )
    return (
        attempts.withColumn("reply", strict_json.parse_any(col("body")))
        .select("symbol", "start_ms", "attempt_id", response_cols)
        .groupBy("symbol", "start_ms")
        .agg(F.min(struct("no_reply", "attempt_id", *fields)).alias("first"))
        .select("symbol", "start_ms", "first.*")
    )


def _build_page_links(attempts: DataFrame, now_ms: int) -> DataFrame:
    """Return one row per page, with an `outcome` if it ends a chain or else a link to the next page at `reached_ms`."""
    bars = strict_json.array_elements(col("reply"))
    last_open_time = try_variant_get(
        try_element_at(bars, lit(-1)), f"$[{OPEN_TIME_INDEX}]", "variant"
    )
    pages = materialize(
        _get_first_responses(
            attempts,
            is_empty=col("body").rlike(r"^\s*\[\s*\]\s*$"),
            cursor=try_add(strict_json.as_integer(last_open_time), lit(MINUTE_MS)),
        )
    )
    page_starts = pages.selectExpr("symbol", "start_ms AS cursor", "true AS leads_on")
    cursor = col("cursor")
    outcome = (
        when(col("no_reply"), "no_reply")
        .when(col("is_empty"), "empty")
        .when(cursor.isNull() | (cursor <= col("start_ms")), "error")
        .when(cursor >= now_ms, "done")
        .when(col("leads_on").isNull(), "broken")
    )
    return pages.join(page_starts, ["symbol", "cursor"], "left").select(
        "symbol",
        "start_ms",
        when(outcome.isNull(), cursor).otherwise(col("start_ms")).alias("reached_ms"),
        outcome.isNull().cast("bigint").alias("steps"),
        outcome.alias("outcome"),
    )


def _apply_pointer_doubling(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its endpoint."""
    successors = paths.select(
        "symbol",
        col("start_ms").alias("reached_ms"),
        struct("reached_ms", "steps", "outcome").alias("rest"),
    )
    extended = (
        paths.filter("outcome IS NULL")
        .join(successors, ["symbol", "reached_ms"])
        .selectExpr(
            "symbol",
            "start_ms",
            "rest.reached_ms",
            "steps + rest.steps AS steps",
            "rest.outcome",
        )
    )
    return paths.filter("outcome IS NOT NULL").unionByName(extended)
