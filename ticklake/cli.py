"""Command-line interface with one subcommand per lake job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from ticklake import folders, schemas
from ticklake.functions.clock import DEFAULT_INTERVAL, INTERVALS
from ticklake.jobs import (
    assistant,
    backfill,
    charts,
    compaction,
    end_to_end,
    forecasts,
    upkeep,
)
from ticklake.operators import chat, feed, live
from ticklake.operators.symbols import Symbols, filter_symbols
from ticklake.plans.catalog import named_queries
from ticklake.session import build_session
from ticklake.sources.bronze_areas import DEFAULT_FILE_BYTES, DEFAULT_SHARDS
from ticklake.sources.database import DatabaseChatLog, DatabaseGold
from ticklake.sources.exchange import (
    ExchangePages,
    PageSource,
    RecordedPages,
    http_fetch,
)
from ticklake.sources.hosted_model import hosted_model
from ticklake.sources.lake import Lake
from ticklake.sources.object_store import object_store_settings
from ticklake.sources.topic import read_folder_stream, topic_at
from ticklake.streaming import ingest, views
from ticklake.streaming.alerts import PriceJumpAlerts
from ticklake.streaming.runner import BATCH_INTERVAL, CATCH_UP, run_streams

# RECORD_VIEWS consume raw topic records; TICK_VIEWS consume the ticks decoded from them.
RECORD_VIEWS = {"prices": views.latest_prices, "alerts": PriceJumpAlerts}
TICK_VIEWS = {
    "candles": views.live_candles,
    "stats": views.running_stats,
    "sessions": views.activity_sessions,
    "vwap": views.sliding_vwap,
}
VIEWS = RECORD_VIEWS | TICK_VIEWS
REBUILDABLE_VIEWS = ("alerts", "candles", "sessions", "stats", "vwap")

OPTIONS = {
    "--lake": dict(
        required=True, help="the lake's root: any URI that Spark can write to"
    ),
    "--store": dict(
        metavar="URL", help="endpoint of the S3-compatible store behind s3a:// paths"
    ),
    "--adopt": dict(
        nargs="+",
        metavar="PATH",
        help="existing history that counts as Bronze where it lies",
    ),
    "--shards": dict(
        type=int,
        default=DEFAULT_SHARDS,
        help="folders that new Bronze rows are spread over",
    ),
    "--feed": dict(
        required=True,
        help="folder in which the exchange's raw messages arrive as Parquet",
    ),
    "--topic": dict(
        required=True,
        type=topic_at,
        help="kafka://SERVERS/NAME, or a folder that stands in for a topic",
    ),
    "--watch": dict(
        required=True,
        nargs="+",
        help="symbols to watch, or a table of them whose path ends in .parquet",
    ),
    "--symbols": dict(nargs="+", help="exactly these symbols instead of all"),
    "--every": dict(
        default=BATCH_INTERVAL,
        help=f"batch interval, or '{CATCH_UP}' to stop once up to date",
    ),
    "--pages": dict(
        required=True,
        help="URL of the exchange's endpoint for bars, or a table of recorded replies",
    ),
    "--recorded": dict(required=True, help="table of the exchange's recorded replies"),
    "--now": dict(
        type=datetime.fromisoformat, help="the time of the run; by default the clock's"
    ),
    "--jdbc": dict(
        metavar="URL",
        help="keep Gold, or the chat log, in this database instead of in the lake",
    ),
    "--table": dict(
        help="the table in that database; by default daily_stats, or chat_logs"
    ),
    "--incremental": dict(
        action="store_true",
        help="take only what Bronze has gained since it was last compacted",
    ),
    "--first-open-day": dict(
        type=date.fromisoformat,
        help="this UTC day and later ones are left alone; by default today",
    ),
    "--file-bytes": dict(
        type=int,
        default=DEFAULT_FILE_BYTES,
        help="the size that merged files should have",
    ),
    "--split": dict(
        required=True,
        type=datetime.fromisoformat,
        help="learn from what was known at this time",
    ),
    "--lost": dict(
        required=True,
        choices=REBUILDABLE_VIEWS,
        help="the view whose saved progress was lost",
    ),
    "--interval": dict(
        default=DEFAULT_INTERVAL, help=f"candle length: {', '.join(INTERVALS)}"
    ),
    "--view": dict(required=True, choices=VIEWS),
    "--requests": dict(required=True, help="Parquet table of chat requests"),
    "--model": dict(
        nargs=2,
        metavar=("URL", "NAME"),
        help="a hosted model; without one, a dry run that logs nothing",
    ),
    "--legacy": dict(
        required=True, help="folder beneath which single-file histories lie"
    ),
    "--out": dict(help="write the whole result to this new folder"),
}


def run_ingest(lake: Lake, args: argparse.Namespace) -> None:
    """Publish the raw feed to the topic and ingest the topic into Bronze."""
    ingest.ingest(
        _read_feed_stream(lake, args),
        lake,
        _get_watchlist(lake, args),
        args.topic,
        args.every,
    )


def run_land(lake: Lake, args: argparse.Namespace) -> None:
    """Ingest the topic into Bronze."""
    ingest.run_bronze_ingest(
        args.topic.subscribe(lake.spark), lake, _get_watchlist(lake, args), args.every
    )


def run_start(lake: Lake, args: argparse.Namespace) -> None:
    """Backfill every watchlist symbol, then ingest the feed."""
    watchlist = _get_watchlist(lake, args)
    page_source = _get_page_source(lake, args)
    end_to_end.backfill_then_stream(
        _read_feed_stream(lake, args),
        lake,
        watchlist,
        _get_run_time(args),
        page_source,
        args.topic,
        args.every,
    )


def run_backfill(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Fetch one-minute bars for the gap at the end of each watchlist symbol's history."""
    return backfill.backfill(
        lake,
        _get_watchlist(lake, args),
        _get_run_time(args),
        _get_page_source(lake, args),
    )


def run_repair(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Fill missing minutes within the stored history from recorded bars."""
    return backfill.repair_gaps(
        lake, lake.spark.read.schema(schemas.KLINE_PAGE).parquet(args.recorded)
    )


def run_replay(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Replay retained topic records that are missing from Bronze after checkpoint loss."""
    return upkeep.replay_topic(
        lake, args.topic.retained(lake.spark), _get_watchlist(lake, args)
    )


def run_migrate(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Copy legacy single-file histories into Bronze and report files that cannot be fully read."""
    return upkeep.migrate_legacy_files(lake, args.legacy)


def run_merge(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Compact the small Bronze files written by streaming jobs, for closed days only."""
    return upkeep.merge_small_files(
        lake, args.first_open_day or datetime.now(UTC).date(), args.file_bytes
    )


def run_compact(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run the nightly job: update Silver from Bronze and upsert into Gold."""
    job = compaction.compact_incrementally if args.incremental else compaction.compact
    return job(lake, _get_run_time(args), _get_gold_store(lake, args))


def run_forecast(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Train a model to predict the next hourly candle's direction, and store model and baseline holdout errors."""
    return forecasts.forecast_direction(lake, args.split)


def run_rebuild(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Rebuild Gold as of the end of each historical day."""
    return compaction.rebuild_gold(lake)


def run_precompute(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Precompute and store candles for every interval."""
    return charts.store_candles(lake)


def run_export(lake: Lake, _: argparse.Namespace) -> DataFrame:
    """Export all Bronze rows in time order, with sequence numbers for replay."""
    return upkeep.export_in_time_order(lake)


def run_stats(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Return the most recently written statistics for each symbol."""
    return compaction.served_stats(_get_gold_store(lake, args), args.symbols)


def run_history(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Return gap-filled candles in time order, ending with the live price if the 'prices' view is maintained."""
    latest_prices_df = views.latest_prices(lake).read()
    return charts.get_candle_history(
        lake, args.symbols, args.interval, latest_prices_df
    ).orderBy("symbol", "time")


def run_quotes(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Return the current quote for each symbol from the 'prices' view."""
    quotes_df = live.realtime_quote(views.latest_prices(lake).read())
    return filter_symbols(quotes_df, args.symbols) if args.symbols else quotes_df


def run_follow(lake: Lake, args: argparse.Namespace) -> None:
    """Stream updates from the topic into a live view."""
    records_df = args.topic.subscribe(lake.spark)
    stream_df = (
        records_df
        if args.view in RECORD_VIEWS
        else feed.decode_ticks_with_symbol(records_df)
    )
    run_streams([VIEWS[args.view](lake).follow(stream_df)], args.every)


def run_restore(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild a live view from the streamed ticks in Bronze so it can resume consuming from Kafka."""
    VIEWS[args.lost](lake).rebuild(lake.bronze.read().filter("seq IS NOT NULL"))


def run_view(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Return the current contents of a live view."""
    return VIEWS[args.view](lake).read()


def run_answer(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Answer chat requests using the 'prices' view, and log the requests and responses."""
    requests_df = lake.spark.read.schema(schemas.CHAT_REQUEST).parquet(args.requests)
    latest_prices_df = views.latest_prices(lake).read()
    if not args.model:
        scratch_lake = Lake(lake.spark, folders.create_scratch_folder(lake.spark))
        return assistant.answer_requests(
            scratch_lake, requests_df, latest_prices_df, chat.STAND_IN_MODEL
        )
    chat_log = DatabaseChatLog(lake.spark, args.jdbc, args.table) if args.jdbc else None
    return assistant.answer_requests(
        lake, requests_df, latest_prices_df, hosted_model(*args.model), chat_log
    )


def run_superseded(lake: Lake, _: argparse.Namespace) -> None:
    """Print the folders and files that a retention job may delete once no reader is using them."""
    for path in lake.superseded():
        print(path)


LAKE_COMMANDS = {
    run_start: ["--feed", "--topic", "--watch", "--pages", "--now", "--every"],
    run_ingest: ["--feed", "--topic", "--watch", "--every"],
    run_land: ["--topic", "--watch", "--every"],
    run_backfill: ["--watch", "--pages", "--now"],
    run_repair: ["--recorded"],
    run_replay: ["--topic", "--watch"],
    run_migrate: ["--legacy"],
    run_merge: ["--first-open-day", "--file-bytes"],
    run_compact: ["--now", "--incremental", "--jdbc", "--table"],
    run_forecast: ["--split"],
    run_rebuild: [],
    run_precompute: [],
    run_export: [],
    run_stats: ["--symbols", "--jdbc", "--table"],
    run_history: ["--symbols", "--interval"],
    run_quotes: ["--symbols"],
    run_follow: ["--view", "--topic", "--every"],
    run_restore: ["--lost"],
    run_view: ["--view"],
    run_answer: ["--requests", "--model", "--jdbc", "--table"],
    run_superseded: [],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Write any result as Parquet if `--out` is set; otherwise show its first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ticklake").setLevel(logging.INFO)
    result_df = _run(args)
    if result_df is not None and args.out:
        result_df.write.parquet(args.out)
    elif result_df is not None:
        result_df.show(truncate=60)


def _run(args: argparse.Namespace) -> DataFrame | None:
    spark = build_session(
        settings=object_store_settings(args.store) if args.store else None
    )
    if args.command == "query":
        return named_queries()[args.name](spark, args.snapshot)
    return args.job(Lake(spark, args.lake, args.adopt or (), args.shards), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ticklake", description="A market-tick lake on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job, options in LAKE_COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.removeprefix("run_"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ["--lake", *options, "--adopt", "--shards"]:
            subparser.add_argument(option, **OPTIONS[option])
    query_parser = subparsers.add_parser(
        "query",
        help="Run a named query over a snapshot folder.",
        epilog="\n".join(
            f"{name}\n    {query.__doc__.splitlines()[0]}"
            for name, query in named_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument("snapshot", help="folder with the input tables")
    for subparser in subparsers.choices.values():
        for option in ["--store", "--out"]:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _read_feed_stream(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return read_folder_stream(lake.spark, args.feed, schemas.FEED_MESSAGE)


def _get_watchlist(lake: Lake, args: argparse.Namespace) -> Symbols:
    if args.watch[0].endswith(".parquet"):
        return lake.spark.read.schema(schemas.WATCHLIST).parquet(*args.watch)
    return args.watch


def _get_page_source(lake: Lake, args: argparse.Namespace) -> PageSource:
    if args.pages.startswith(("http://", "https://")):
        return ExchangePages(http_fetch(args.pages))
    return RecordedPages(lake.spark.read.schema(schemas.KLINE_PAGE).parquet(args.pages))


def _get_gold_store(lake: Lake, args: argparse.Namespace) -> compaction.Gold:
    return DatabaseGold(lake.spark, args.jdbc, args.table) if args.jdbc else lake.gold


def _get_run_time(args: argparse.Namespace) -> datetime:
    return args.now or datetime.now(UTC)
