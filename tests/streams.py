"""Streaming test helpers for feeding micro-batches and simulating a crash before a checkpoint commit."""

import os
import time
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_arrow_table, with_sequence_ids
from ticklake.sources.topic import read_folder_stream


class FileStreamSource:
    """A file-based streaming source for tests. Each file written is read as one micro-batch."""

    def __init__(self, folder: Path, schema: str):
        folder.mkdir()
        self.folder = folder
        self._schema = schema
        self._delivered = 0
        self._opened = time.time()

    def deliver(self, *records: Sequence) -> Path:
        """Write the records as one file, adding sequence IDs that continue from the previous batch."""
        return self.deliver_table(
            make_arrow_table(
                self._schema, with_sequence_ids(records, self._delivered + 1)
            )
        )

    def deliver_table(self, table: pa.Table) -> Path:
        """Atomically write a Parquet file with a later modification time than all previous files."""
        self._delivered += len(table)
        temp_path = self.folder / ".incoming"
        pq.write_table(table, temp_path)
        os.utime(temp_path, (self._opened + self._delivered,) * 2)
        return temp_path.rename(self.folder / f"{self._delivered}.parquet")

    def stream(self) -> DataFrame:
        return read_folder_stream(
            SparkSession.active(), str(self.folder), self._schema, files_per_batch=1
        )


def uncommit_last_batch(checkpoint_dir: str) -> None:
    """Delete the last checkpoint commit so its batch is replayed, simulating a crash just after the write."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
