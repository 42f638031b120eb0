"""Backfill sources for pages of one-minute bars: the exchange API or its recorded responses.

A page source implements `attempts(gaps, now_ms)`, which returns `schemas.KLINE_PAGE` rows plus each
symbol's `resume_ms`.
"""

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from ticklake.folders import materialize
from ticklake.operators.lookup import join_lookup
from ticklake.operators.paging import BARS_PER_PAGE, PAGE_MS, plan_backfill_pages
from ticklake.sources.retries import Retries

log = logging.getLogger(__name__)

Fetch = Callable[[str, int], str]


@dataclass(frozen=True)
class RecordedPages:
    """Page source that replays recorded attempts, including retries, instead of calling the exchange."""

    recorded: DataFrame

    def attempts(self, gaps: DataFrame, now_ms: int) -> DataFrame:
        """Return the recorded attempts for every page that can overlap its symbol's gap."""
        past_attempts = self.recorded.where(col("start_ms") < now_ms)
        joined_df = join_lookup(past_attempts, gaps.select("symbol", "resume_ms"))
        return joined_df.where(col("start_ms") > col("resume_ms") - PAGE_MS)


@dataclass(frozen=True)
class ExchangePages:
    """Page source that calls `fetch(symbol, start_ms)` on executors to get each response body.

    At most `connections` requests run concurrently. A request that raises or returns invalid JSON is retried
    according to `retries`; once retries are exhausted, the page's body is null.
    """

    fetch: Fetch
    retries: Retries = Retries()
    connections: int = 8

    def attempts(self, gaps: DataFrame, now_ms: int) -> DataFrame:
        """Fetch every page in the gaps. Responses are materialized eagerly so that later steps do not refetch them."""
        pages = plan_backfill_pages(gaps, now_ms).withColumn(
            "resume_ms", col("start_ms") - col("page_no") * PAGE_MS
        )
        responses = (
            pages.select("symbol", "start_ms", "resume_ms")
            .repartition(self.connections, "symbol", "start_ms")
            .mapInPandas(
                self._request_all,
                "symbol string, start_ms bigint, resume_ms bigint, body string",
            )
        )
        return materialize(
            responses.withColumn("attempt_id", monotonically_increasing_id())
        )

    def _request_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Responses are large, so yield them one at a time instead of buffering the whole batch.
            for page in batch.to_dict("records"):
                yield pd.DataFrame(
                    [page | {"body": self._request(page["symbol"], page["start_ms"])}]
                )

    def _request(self, symbol: str, start_ms: int) -> str | None:
        def fetch_and_validate() -> str:
            body = self.fetch(symbol, start_ms)
            json.loads(body)
            return body

        try:
            return self.retries.call(fetch_and_validate)
        except Exception as error:
            log.warning("no page for %s at %d: %r", symbol, start_ms, error)
            return None


PageSource = RecordedPages | ExchangePages


def http_fetch(url: str, timeout_seconds: float = 10.0) -> Fetch:
    """Build a `fetch` function that requests bars from the exchange's REST endpoint."""

    def fetch(symbol: str, start_ms: int) -> str:
        # Query parameters for one page of one-minute bars.
        query = urlencode(
            {
                "symbol": symbol,
                "interval": "1m",
                "startTime": start_ms,
                "limit": BARS_PER_PAGE,
            }
        )
        with urlopen(f"{url}?{query}", timeout=timeout_seconds) as response:
            return response.read().decode()

    return fetch
