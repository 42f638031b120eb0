"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(**columns: Column) -> Column:
    """Project named columns through a generator so downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions into it, but
    it does not push one below a generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
