"""Parsing and range validation of coordinate strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_coordinate(text: Column | str) -> Column:
    """Parse a string with a decimal point or comma as a 32-bit float, widened to double; null if unparsable."""
    parsed = F.replace(text, F.lit(","), F.lit(".")).try_cast("float").cast("double")
    # Adding zero normalizes -0.0 to 0.0, so that equal values also print and hash identically.
    return parsed + 0.0


def zero_if_out_of_range(value: Column, limit: float) -> Column:
    """Replace NaN and values outside [-limit, limit] with 0.0, preserving nulls."""
    # Spark orders NaN above every number, so this comparison also catches NaN.
    return F.when(F.abs(value) > limit, 0.0).otherwise(value)


def has_coordinates() -> Column:
    """Return true for conformed rows whose latitude and longitude are both non-null and non-zero."""
    return F.coalesce(
        (F.col("latitude") != 0) & (F.col("longitude") != 0), F.lit(False)
    )
