"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from ticklake.functions.barrier import pushdown_barrier


def valid_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, regardless of downstream filters."""
    packed = df.select(F.struct("*").alias("given"), pushdown_barrier(made=struct))
    return unpack_row(
        packed,
        **{name: col("made")[name] for name in packed.schema["made"].dataType.names},
    )


def unpack_row(packed: DataFrame, /, **columns: Column) -> DataFrame:
    """Expand the `given` struct into top-level columns, adding or overwriting `columns`.

    Operators pack the input row into this struct to avoid name collisions with their internal columns.
    """
    row = col("given")
    for name, column in columns.items():
        row = row.withField(name, column)
    return packed.select(row.alias("row")).select("row.*")
