"""Salted join for two large tables with a potentially skewed join key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

NUM_SALTS = 1_024


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table with one row per key. `df` is read twice, so it should be materialized.

    Rows are salted by a hash of the `spread_by` column. Each lookup row is replicated only for the salts that
    occur with its key, so a lookup table as large as `df` is not multiplied by the number of salts.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], how).drop("salt")
