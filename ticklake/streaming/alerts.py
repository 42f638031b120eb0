"""Streaming alerts for sudden price changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticklake import schemas
from ticklake.functions.amounts import is_positive
from ticklake.operators import feed, live
from ticklake.sources.lake import Lake
from ticklake.sources.tables import KeyedTable, Table
from ticklake.streaming.runner import StreamJob
from ticklake.streaming.views import require_exclusive_run

_JOB_NAME = "price_jumps"


class PriceJumpAlerts:
    """Alerts for quotes that differ from the symbol's previous quote by more than `relative_threshold`.

    Keyed state would route all of a hot symbol's quotes through one task. Instead, each batch is scanned
    in parallel slices, and each symbol's last price is stored in a table between batches.
    """

    def __init__(self, lake: Lake, relative_threshold: float = 0.02):
        view_dir = f"{lake.root}/views/{_JOB_NAME}"
        self._lake = lake
        self._share = relative_threshold
        self.alerts = Table(lake.spark, f"{view_dir}/alerts", schemas.PRICE_ALERT)
        self.last_prices = KeyedTable(
            lake.spark, f"{view_dir}/last_prices", schemas.LATEST_PRICE, ["symbol"]
        )

    def follow(self, records: DataFrame) -> StreamJob:
        """Build the job that appends alerts as topic records arrive. Raises if a previous checkpoint was lost."""
        require_exclusive_run(self._lake, _JOB_NAME, self.alerts)
        quotes = (
            feed.decode_quotes(records)
            .filter(col("price") > 0)
            .select("seq", "symbol", "price", "event_time")
        )
        return StreamJob(
            _JOB_NAME,
            quotes.writeStream.foreachBatch(self.add),
            self._lake.progress(_JOB_NAME),
        )

    def rebuild(self, history: DataFrame) -> None:
        """Rebuild alerts and last prices from `history`: all streamed ticks that the next stream won't deliver."""
        quotes = (
            history.select("seq", "symbol", "price", "event_time")
            .dropna()
            .filter(is_positive(col("price")))
        )
        empty_prices = schemas.empty_dataframe(self._lake.spark, schemas.LATEST_PRICE)
        self.last_prices.replace(live.latest_ticks(quotes))
        self.alerts.replace(live.price_jumps(quotes, empty_prices, self._share))

    def add(self, quotes: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Alerts are written first, so a replay never compares a batch with itself."""
        tag = f"{self._lake.stream_run(_JOB_NAME)}:{batch_id}"
        quotes.persist()
        try:
            if not self.alerts.has(tag):
                self.alerts.append(
                    live.price_jumps(quotes, self.last_prices.read(), self._share), tag
                )
            self.last_prices.upsert(live.latest_ticks(quotes))
            self.alerts.fold()
        finally:
            quotes.unpersist()

    def read(self) -> DataFrame:
        """Return all stored alerts."""
        return self.alerts.read()
