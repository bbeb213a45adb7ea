"""Helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a top-level column by its literal name."""
    return col(quote_identifier(name))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so the optimizer can't inline it into downstream filters."""
    return explode(array(expr))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero, without converting to double."""
    return call_function("div", dividend, divisor)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
