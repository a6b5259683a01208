"""Run counters: count rows per action and list every expected action."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def hit(cond: Column) -> Column:
    """1 for rows meeting ``cond``, else 0 (null counts as not met)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def observed(df: DataFrame, counts: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """The frame, and counters that fill while it is written: the rows meeting each condition, or sums."""
    seen = Observation()
    return df.observe(seen, *[F.coalesce(F.sum(c.cast("bigint")), F.lit(0)).alias(name) for name, c in counts.items()]), seen


def tally(df: DataFrame, sums: dict[tuple[str, ...], Column],
          names: tuple[str, ...] = ("action",)) -> DataFrame:
    """One row per counter, in the given order, from a single pass over ``df``.

    ``sums`` maps each counter's name parts (one per column of ``names``) to
    a per-row number to add up (use :func:`hit` to count rows meeting a
    condition). Spark runs this as one partial-then-final aggregation, so the
    rows behind several counters are read once, not once per counter.
    """
    return tally_aggregates(df, {k: F.sum(c) for k, c in sums.items()}, names)


def tally_aggregates(df: DataFrame, aggs: dict[tuple[str, ...], Column],
                     names: tuple[str, ...] = ("action",)) -> DataFrame:
    """Like :func:`tally`, with each counter given as an aggregate expression."""
    cols = [F.coalesce(c, F.lit(0)).cast("bigint").alias(f"_c{i}") for i, c in enumerate(aggs.values())]
    rows = F.array(*[
        F.struct(*[F.lit(part).alias(n) for part, n in zip(key, names)], F.col(f"_c{i}").alias("n"))
        for i, key in enumerate(aggs)])
    return df.agg(*cols).select(F.explode(rows).alias("_r")).select(
        *[F.col(f"_r.{n}").alias(n) for n in names], F.col("_r.n").alias("n"))
