"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, lower, lpad, transform


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(column).cast("binary")


def to_hex64(value: Column | str) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(value), 16, "0"))


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def bind_once(value: Column, expr_fn: Callable[[Column], Column]) -> Column:
    """Apply `expr_fn` to `value`, evaluating `value` at most once per row even if it is reused."""
    return transform(array(value), expr_fn)[0]
