"""Control when expensive expressions are evaluated."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` in a single-row generator to block predicate pushdown.

    The optimizer pushes a filter below a projection by copying the projected expressions into it, which
    would parse the same text twice. It does not push filters through a generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
