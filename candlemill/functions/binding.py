"""Helpers for aliasing and binding expressions, mainly so that Spark evaluates expensive ones only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, transform


def named_exprs(**exprs: str) -> list[Column]:
    """Return a column for each Spark SQL expression, aliased to its keyword name."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that downstream filters reuse its result instead of re-evaluating it.

    Predicate pushdown inlines projected expressions into filters but stops at a generator. This generator yields
    exactly one row per input row. Only one is allowed per `select`.
    """
    return explode(array(value))


def evaluate_fields_once(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once as in `evaluate_once`. A null struct yields null fields."""
    return inline(array(struct))
