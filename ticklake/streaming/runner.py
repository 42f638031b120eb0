"""Start and monitor streaming jobs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)

BATCH_INTERVAL = "10 seconds"

# Pass as the batch interval to use the availableNow trigger: process all available data, then stop.
CATCH_UP = "catch-up"


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and its checkpoint location (`progress`)."""

    name: str
    writer: DataStreamWriter
    progress: str

    def start(self, interval: str = BATCH_INTERVAL) -> StreamingQuery:
        """Start the query in the background, resuming from its checkpoint if one exists."""
        trigger = (
            {"availableNow": True}
            if interval == CATCH_UP
            else {"processingTime": interval}
        )
        return (
            self.writer.option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )


def run_streams(jobs: Sequence[StreamJob], interval: str = BATCH_INTERVAL) -> None:
    """Run jobs concurrently until one terminates, then stop the others. Job failures propagate to the caller.

    With `CATCH_UP`, jobs run sequentially instead, so each sees the full output of the earlier ones.
    """
    for job_group in [[job] for job in jobs] if interval == CATCH_UP else [jobs]:
        active_queries = {}
        try:
            for job in job_group:
                active_queries[job.name] = job.start(interval)
            _await_any_termination(active_queries)
        finally:
            for query in active_queries.values():
                query.stop()


def _await_any_termination(active_queries: dict[str, StreamingQuery]) -> None:
    last_batch_ids = dict.fromkeys(active_queries, -1)
    while True:
        for job_name, query in active_queries.items():
            terminated = query.awaitTermination(timeout=5)
            last_batch_ids[job_name] = _log_observed_counts(
                job_name, query, after=last_batch_ids[job_name]
            )
            if terminated:
                return


def _log_observed_counts(job_name: str, query: StreamingQuery, after: int) -> int:
    """Log nonzero observed metrics for batch IDs greater than `after`, and return the last batch ID handled."""
    for progress in query.recentProgress:
        if progress.batchId > after and progress.numInputRows:
            after = progress.batchId
            for observation_name, counts in progress.observedMetrics.items():
                if any(counts):
                    log.warning(
                        "%s, batch %d, %s: %s",
                        job_name,
                        progress.batchId,
                        observation_name,
                        counts.asDict(),
                    )
    return after
