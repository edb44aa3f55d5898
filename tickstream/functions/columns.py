"""Evaluate costly expressions once per row, whatever the optimizer pushes down.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting each column by its defining expression. For a JSON
parse that means one parse per tested field. Routing the expressions
through a one-element ``inline`` generator turns them into real columns of
the plan, which a pushed-down filter can only reference, never re-inline.
The generator stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, keep: list[str], **named: Column) -> DataFrame:
    """``df``'s ``keep`` columns plus each ``named`` expression, evaluated exactly once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in named.items()]))))
