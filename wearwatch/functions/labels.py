"""Conversions between string labels, booleans and class indices."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from wearwatch.domain import CLASSES, MAINTENANCE, NO_MAINTENANCE


def to_label(condition: Column) -> Column:
    """Return Maintenance if the condition is true, and NoMaintenance if it is false or null."""
    return when(condition, MAINTENANCE).otherwise(NO_MAINTENANCE)


def is_maintenance(label_col: str = "label") -> Column:
    """Return whether the named column equals Maintenance."""
    return col(label_col) == MAINTENANCE


def indexed_label(classes: Sequence[str] = CLASSES) -> Column:
    """Encode ``label`` as a class index. The metadata declares both classes to MLlib, even if only one occurs."""
    metadata = {"ml_attr": {"type": "nominal", "vals": list(classes)}}
    return (
        (col("label") == classes[1])
        .cast("double")
        .alias("indexed_label", metadata=metadata)
    )
