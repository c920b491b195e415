"""Compute an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def with_bound(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``keep`` columns plus ``exprs``, each evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter and expression
    that uses it, so a parse (split, JSON) referenced ten times runs ten
    times, and filters on it are pushed below any repartition. Emitting the
    values through a one-element ``inline`` generator makes them real
    columns: later filters stay above the generator and each row is parsed
    once.
    """
    row = F.struct(*[F.col(c) for c in keep], *[e.alias(n) for n, e in exprs.items()])
    return df.select(F.inline(F.array(row)))
