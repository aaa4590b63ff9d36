"""Field-level record comparison and exact integer division."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so that any dots or backticks in it are treated literally."""
    return "`{}`".format(name.replace("`", "``"))


def row_digest(fields: Iterable[str]) -> Column:
    """Return a 16-byte hash of the given fields for null-safe row comparison."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)), 1, 16)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, sorted by code point."""
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )


def differing_fields(before: Column, after: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return join_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in fields}
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer by `divisor`, rounding down. Exact up to 64 bits."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative integer by `divisor`, rounding up. Exact up to 64 bits."""
    return floor_div(dividend, divisor) + (dividend % divisor > 0).cast("int")
