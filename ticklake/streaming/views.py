"""Materialized views that streaming jobs maintain in the lake, readable after any micro-batch.

A view's `follow` builds the job that maintains it, and `read` returns its current contents.

Views with one row per symbol keep that row in Spark's state store and upsert it when it changes. Views
with a row per time bucket could never evict such state, since any bucket may receive a late tick. They are
stateless instead: each batch writes partial aggregates partitioned by day, and days with multiple parts are
merged on read.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds

from ticklake import schemas
from ticklake.functions.clock import (
    DEFAULT_INTERVAL,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    day_number,
    to_utc_date,
    interval_seconds,
)
from ticklake.operators import activity, candles, live, requests, stats
from ticklake.operators.ticks import filter_valid_trades
from ticklake.sources.lake import Lake
from ticklake.sources.tables import KeyedTable, MergeOnReadTable, Table
from ticklake.streaming.runner import StreamJob

Transform = Callable[[DataFrame], DataFrame]


class MissingCheckpointError(RuntimeError):
    """Raised when a view holds data from a stream whose checkpoint is lost, so new records can't be identified."""


def require_exclusive_run(lake: Lake, name: str, table: Table) -> str:
    """Return the job's run ID, or raise `MissingCheckpointError` if another run has written to its table."""
    run_id = lake.stream_run(name)
    if table.version().tags.keys() - {run_id}:
        raise MissingCheckpointError(
            f"the saved progress of '{name}' is lost; rebuild the view, then follow it again"
        )
    return run_id


class SymbolView:
    """A view with one or a few rows per symbol, upserted from a streaming aggregation. `finish` is applied on read."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: str,
        aggregate: Transform,
        key: Sequence[str] = ("symbol",),
        finish: Transform = lambda df: df,
    ):
        self._lake = lake
        self._name = name
        self._aggregate = aggregate
        self._finish = finish
        self.table = KeyedTable(lake.spark, f"{lake.root}/views/{name}", schema, key)

    def follow(self, stream_df: DataFrame) -> StreamJob:
        """Build the job that maintains the view."""
        update_writer = self._aggregate(stream_df).writeStream.outputMode("update")
        run_id = self._lake.stream_run(self._name)
        writer = update_writer.foreachBatch(
            lambda batch_df, batch_id: self.table.upsert(
                batch_df, f"{run_id}:{batch_id}"
            )
        )
        return StreamJob(self._name, writer, self._lake.progress(self._name))

    def read(self) -> DataFrame:
        """Return the current contents of the view."""
        return self._finish(self.table.read())


class TotalsView(SymbolView):
    """A `SymbolView` of all-time totals, which a stream cannot resume after losing its state.

    Each symbol has one row from the stream and one for the history used in the last rebuild.
    `merge` combines the two on read.
    """

    def __init__(
        self, lake: Lake, name: str, schema: str, aggregate: Transform, merge: Transform
    ):
        super().__init__(
            lake,
            name,
            f"{schema}, is_rebuilt boolean",
            aggregate,
            ("symbol", "is_rebuilt"),
            merge,
        )

    def follow(self, stream_df: DataFrame) -> StreamJob:
        """Build the job that maintains the view. Raises if a previous checkpoint was lost."""
        require_exclusive_run(self._lake, self._name, self.table)
        return super().follow(stream_df)

    def rebuild(self, history: DataFrame) -> None:
        """Rebuild the view after checkpoint loss from `history`: all rows that the next stream won't deliver."""
        if self._lake.stream_run(self._name) in self.table.version().tags:
            raise ValueError(
                f"'{self._name}' still has its progress, so a rebuild would count its rows twice"
            )
        self.table.replace(self._aggregate(history).withColumn("is_rebuilt", lit(True)))


class SummaryView:
    """A view that merges the partial aggregates of all batches and applies `finish` on read."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: str,
        summarise: Transform,
        merge: Transform,
        finish: Transform = lambda df: df,
        day: Column | None = None,
    ):
        self._lake = lake
        self._name = name
        self._summarise = summarise
        self._finish = finish
        day = to_utc_date(col("time")) if day is None else day
        self.table = MergeOnReadTable(
            lake.spark, f"{lake.root}/views/{name}", schema, merge, day
        )

    def follow(self, stream_df: DataFrame) -> StreamJob:
        """Build the job that maintains the view. Raises if a previous checkpoint was lost."""
        require_exclusive_run(self._lake, self._name, self.table)
        return StreamJob(
            self._name,
            stream_df.writeStream.foreachBatch(self.add),
            self._lake.progress(self._name),
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's partial aggregates, unless they were already committed before a restart."""
        tag = f"{self._lake.stream_run(self._name)}:{batch_id}"
        if not self.table.has(tag):
            self.table.add(self._summarise(batch_df), tag)

    def rebuild(self, history: DataFrame) -> None:
        """Rebuild the view from `history`: all rows (e.g. from Bronze) that the next stream won't deliver."""
        self.table.replace(self._summarise(history))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the current contents of the view, computed from only the UTC partitions for `days` if given."""
        return self._finish(
            self.table.read(None if days is None else set(map(day_number, days)))
        )


def latest_prices(lake: Lake, with_origin: bool = False) -> SymbolView:
    """Build a view of each symbol's latest price by arrival order. Consumes topic records.

    A symbol's ticks may span any number of partitions. The last tick in each is kept, so the result doesn't
    depend on which partition is read faster. `with_origin` includes the record's position in the topic.
    """

    def select_latest_prices(partition_prices: DataFrame) -> DataFrame:
        latest_df = live.latest_across_partitions(partition_prices)
        return (
            latest_df
            if with_origin
            else latest_df.select("symbol", "price", "event_time")
        )

    key_columns = ("symbol", "partition_id")
    return SymbolView(
        lake,
        "latest_prices",
        schemas.PARTITION_PRICE,
        live.latest_per_partition,
        key_columns,
        select_latest_prices,
    )


def running_stats(lake: Lake) -> TotalsView:
    """Build a view of all-time price statistics per symbol. Consumes ticks."""
    return TotalsView(
        lake,
        "running_stats",
        schemas.RUNNING_STATS,
        stats.running_stats,
        stats.merge_running_stats,
    )


def live_candles(lake: Lake, interval: str = DEFAULT_INTERVAL) -> SummaryView:
    """Build a view of gap-filled candles. Consumes ticks; a late tick corrects its own bucket and later ones."""
    bucket_seconds = interval_seconds(interval)
    return SummaryView(
        lake,
        f"candles_{bucket_seconds}s",
        schemas.PRICE_BUCKET,
        summarise=lambda ticks: candles.ohlc_buckets(ticks, bucket_seconds).drop(
            "open"
        ),
        merge=_merge_price_buckets,
        finish=lambda buckets: candles.build_candles_from_buckets(
            buckets, bucket_seconds
        ),
    )


def activity_sessions(lake: Lake, max_silence: int = 30 * MINUTE) -> SummaryView:
    """Build a view of per-symbol sessions, split on gaps longer than `max_silence` seconds. Consumes ticks."""
    return SummaryView(
        lake,
        f"sessions_{max_silence}s",
        schemas.ACTIVITY_SPAN,
        summarise=lambda ticks: activity.activity_spans(ticks, max_silence),
        merge=activity.merge_spans,
        finish=lambda spans: activity.sessionize(spans, max_silence),
    )


def sliding_vwap(lake: Lake) -> SummaryView:
    """Build a view of volume and VWAP over one-hour windows that slide every 15 minutes. Consumes ticks."""
    return SummaryView(
        lake,
        "sliding_vwap",
        schemas.VOLUME_BUCKET,
        summarise=lambda ticks: activity.volume_buckets(ticks, QUARTER_HOUR),
        merge=activity.merge_volumes,
        finish=lambda buckets: activity.sliding_vwap(buckets, QUARTER_HOUR, HOUR),
    )


class ChatContext:
    """A view that joins each chat question with the preceding 15 minutes of trading in its symbol.

    Late trades are included however long after the question they arrive, so results are never final. Both
    streams are therefore reduced and stored incrementally, then joined on read.
    """

    def __init__(self, lake: Lake):
        self._questions = SummaryView(
            lake,
            "chat_questions",
            schemas.CHAT_QUESTION,
            summarise=_deduplicate_questions,
            merge=_deduplicate_questions,
            day=to_utc_date(unix_seconds("received_at")),
        )
        self._minutes = SummaryView(
            lake,
            "chat_minutes",
            schemas.PRICE_BUCKET,
            summarise=lambda ticks: candles.ohlc_buckets(
                filter_valid_trades(ticks), MINUTE
            ).drop("open"),
            merge=_merge_price_buckets,
        )

    def follow(self, questions: DataFrame, ticks: DataFrame) -> list[StreamJob]:
        """Build the two independent jobs that maintain the view."""
        return [self._questions.follow(questions), self._minutes.follow(ticks)]

    def read(self) -> DataFrame:
        """Return the current contents of the view."""
        return requests.market_context(self._questions.read(), self._minutes.read())


def _deduplicate_questions(rows: DataFrame) -> DataFrame:
    return requests.distinct_questions(rows, "received_at")


def _merge_price_buckets(buckets: DataFrame) -> DataFrame:
    return candles.merge_buckets(buckets, n_rows=F.sum("n_rows"))
