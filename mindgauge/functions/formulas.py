"""Helpers for building Spark SQL expressions over arrays.

A session's trials are stored in one array, so aggregating them needs no shuffle. Expressions are
SQL strings because lambdas are more readable in SQL and a large expression takes only one JVM call.
The `D` suffix makes a numeric literal a double instead of a decimal.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> Column:
    """Build a constant `array<string>` column. The array may be empty."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def let(bindings: Mapping[str, str], body: str) -> str:
    """Evaluate each binding once, in order, and expose it by name to later bindings and `body`.

    Spark does not eliminate common subexpressions inside lambdas, so repeated ones are recomputed.
    Calling `aggregate` on an empty array passes the initial value directly to the finish function.
    """
    for name, expr in reversed(list(bindings.items())):
        body = f"aggregate(array(), {expr}, (same, unused) -> same, {name} -> {body})"
    return body


def named_struct_expr(fields: Mapping[str, str]) -> str:
    """Build a `named_struct` expression from field names and SQL expressions."""
    return f"named_struct({_format_entries(fields)})"


def map_expr(entries: Mapping[str, str]) -> str:
    """Build a `map` expression from string keys and SQL expressions."""
    return f"map({_format_entries(entries)})"


def _format_entries(entries: Mapping[str, str]) -> str:
    return ", ".join(f"{sql_literal(name)}, {expr}" for name, expr in entries.items())


def total(values: str) -> str:
    """Build SQL for the sum of a null-free array; 0 if it is empty."""
    return f"aggregate({values}, 0D, (so_far, x) -> so_far + x)"


def mean(values: str) -> str:
    """Build SQL for the mean of a null-free array; null if it is empty."""
    return let({"xs": values}, f"try_divide({total('xs')}, size(xs))")


def sample_sd(values: str) -> str:
    """Build SQL for the sample SD of a null-free array; null for fewer than two values."""
    sum_squares = (
        "aggregate(xs, 0D, (so_far, x) -> so_far + (x - centre) * (x - centre))"
    )
    return let(
        {"xs": values, "centre": f"try_divide({total('xs')}, size(xs))"},
        f"if(size(xs) > 1, sqrt({sum_squares} / (size(xs) - 1)), NULL)",
    )
