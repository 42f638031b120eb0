"""Jobs that backfill history from the exchange's one-minute bars."""

from datetime import datetime

from pyspark.sql import DataFrame

from ticklake.folders import materialize
from ticklake.functions.clock import epoch_ms
from ticklake.operators import bars
from ticklake.operators.paging import (
    extract_backfill_ticks,
    get_resume_points,
    filter_stale_symbols,
)
from ticklake.operators.symbols import Symbols, normalize_watchlist
from ticklake.sources.exchange import PageSource
from ticklake.sources.lake import Lake


def fetch_missing_history(
    lake: Lake, watchlist: Symbols, now: datetime, page_source: PageSource
) -> DataFrame:
    """Fetch the ticks between each watchlist symbol's high-water mark and `now`."""
    watchlist_df = normalize_watchlist(lake.spark, watchlist)
    resume_points = get_resume_points(
        watchlist_df, lake.bronze.high_water_marks(watchlist_df), epoch_ms(now)
    )
    return extract_backfill_ticks(
        page_source.attempts(filter_stale_symbols(resume_points), epoch_ms(now))
    )


def backfill(
    lake: Lake, watchlist: Symbols, now: datetime, page_source: PageSource
) -> DataFrame:
    """Backfill every watchlist symbol up to `now` and return the rows appended to Bronze.

    If a request fails, the symbol's earlier pages are kept and the next run resumes from the failed page.
    """
    base_version = lake.bronze.backfilled.version()
    return lake.bronze.backfilled.append(
        fetch_missing_history(lake, watchlist, now, page_source), base=base_version
    )


def repair_gaps(lake: Lake, pages: DataFrame) -> DataFrame:
    """Fill missing minutes within the stored history from fetched pages and return the appended rows."""
    base_version = lake.bronze.backfilled.version()
    return lake.bronze.backfilled.append(
        bars.find_gap_fill_bars(lake.bronze.read(), pages), base=base_version
    )


def export_merged_history(lake: Lake, pages: DataFrame) -> DataFrame:
    """Write stored history and all fetched bars as one sorted, deduplicated export, and return it."""
    fetched_ticks = materialize(bars.klines_to_ticks(pages))
    return lake.save(
        "exports/merged_history", bars.merge_backfill(lake.bronze.read(), fetched_ticks)
    )
