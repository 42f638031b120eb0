"""Join a large, skewed table to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from ticklake.folders import materialize_with_size
from ticklake.session import get_broadcast_threshold

NUM_SALT_BUCKETS = 16


class Lookup:
    """A lookup table with one or a few rows per join key, materialized and sized once for skew-resistant joins.

    A table within the session's broadcast threshold is broadcast, avoiding a shuffle. Otherwise each key is
    salted across `NUM_SALT_BUCKETS` partitions, which adaptive query execution splits further where needed.
    """

    def __init__(self, table: DataFrame, key: Sequence[str] = ("symbol",)):
        self.table, self._size = materialize_with_size(table)
        self._key = list(key)

    def join(
        self, df: DataFrame, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join a batch or streaming DataFrame. The salt is a hash of the `spread_by` columns (default: all columns)."""
        if self._size <= get_broadcast_threshold(df.sparkSession):
            return df.join(broadcast(self.table), self._key, how)
        salted = df.withColumn(
            "salt", pmod(F.hash(*(spread_by or df.columns)), lit(NUM_SALT_BUCKETS))
        )
        replicated_lookup = self.table.withColumn(
            "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
        )
        return salted.join(
            replicated_lookup.hint("merge"), [*self._key, "salt"], how
        ).drop("salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str] = ("symbol",),
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `df` to `lookup` through a single-use `Lookup`."""
    return Lookup(lookup, key).join(df, how, spread_by)
