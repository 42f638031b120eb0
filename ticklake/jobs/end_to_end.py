"""Jobs that chain batch and streaming stages."""

from datetime import datetime

from pyspark.sql import DataFrame

from ticklake.functions.clock import epoch_ms
from ticklake.jobs.backfill import fetch_missing_history
from ticklake.jobs.compaction import compact, served_stats
from ticklake.operators.symbols import Symbols
from ticklake.sources.exchange import PageSource
from ticklake.sources.lake import Lake
from ticklake.sources.topic import Topic
from ticklake.streaming.ingest import ingest
from ticklake.streaming.runner import BATCH_INTERVAL, CATCH_UP


def backfill_then_stream(
    messages: DataFrame,
    lake: Lake,
    watchlist: Symbols,
    now: datetime,
    page_source: PageSource,
    topic: Topic | None = None,
    interval: str = BATCH_INTERVAL,
) -> None:
    """Backfill every watchlist symbol up to `now`, then stream live trades into Bronze.

    The backfill must run first because live ticks advance the resume points. A commit ID derived from `now` is
    stored with the backfilled rows, so a restart with the same `now` skips straight to streaming.
    """
    commit_id = f"sync:{epoch_ms(now)}"
    if not lake.bronze.backfilled.has(commit_id):
        lake.bronze.backfilled.append(
            fetch_missing_history(lake, watchlist, now, page_source), commit_id
        )
    ingest(messages, lake, watchlist, topic, interval)


def feed_to_stats(
    messages: DataFrame, lake: Lake, watchlist: Symbols, run_time: datetime
) -> DataFrame:
    """Process all available feed messages through Bronze, Silver and Gold, and return the served statistics."""
    ingest(messages, lake, watchlist, interval=CATCH_UP)
    compact(lake, run_time)
    return served_stats(lake.gold.read())
