"""Guards against NaN and infinity, which Spark sorts above all finite values instead of ignoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    return F.expr(f"abs(double(`{col_name}`)) < double('inf')")


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null and normalizing -0.0 to 0.0."""
    return F.when(is_finite(col_name), F.expr(f"double(`{col_name}`) + 0D"))


def nan_to_null(value: Column) -> Column:
    """Cast the value to double, replacing NaN with null."""
    return F.nanvl(value.cast("double"), F.lit(None))


def is_binary(col_name: str) -> Column:
    """Check whether the column holds a valid binary label (0 or 1)."""
    return F.col(col_name).isin(0, 1)
