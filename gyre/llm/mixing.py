"""Mix sources to target weights by pivotal rounding of copy numbers.

A source that should give 1.4 times its words takes each document once and a
second time with probability 0.4. Pivotal rounding settles these
probabilities in pairs: words move at random from one document of a pair to
the other until one of them is taken whole or not at all. Each group of
documents leaves at most one open document, which meets those of other groups
in the next level of a tree. The last document of a source can't be settled in
a pair: it is drawn, and other documents of the last group make up for the
words that this draw adds or takes away.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.llm.common import documents, numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents settled together in one group of the tree.
GROUP = 1000
OPEN = "source string, bucket long, id long, size long, source_size long, target double, copies long, open double"


def source_targets(totals: DataFrame, limit: float) -> DataFrame:
    """Add ``target`` to sources (source, source_size, weight).

    The sources share the sum of all sizes by weight. No target exceeds
    ``limit`` times the source's size; what is cut off is shared again by
    weight among the others until none is above.
    """
    cap = F.col("source_size") * F.lit(float(limit))
    everything = totals.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        capped = cap <= F.col("weight") * F.lit(level)
        taken, weight, n = totals.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)).first()
        if n == full or not weight:
            return totals.withColumn("target", F.when(capped, cap).otherwise(F.col("weight") * F.lit(level)))
        level, full = (everything - (taken or 0.0)) / weight, n


def _settle(last: bool):
    """Settle the open probabilities of one group; at most one stays open, none in the last level."""
    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "id", "size"]).reset_index(drop=True)
        draw = np.random.default_rng([zlib.crc32(repr(key).encode()), len(rows)]).random(len(rows) + 1)
        p, size = rows["open"].to_numpy(float).copy(), rows["size"].to_numpy(float)
        extra, choice, held = np.zeros(len(rows), np.int64), np.flatnonzero(p > 0), -1
        for j in choice:
            if held >= 0:
                u, v = size[held], size[j]
                up, down = min((1 - p[held]) * u, p[j] * v), min(p[held] * u, (1 - p[j]) * v)
                move = up if draw[j] * (up + down) < down else -down
                p[held] += move / u
                p[j] -= move / v
                for i in (held, j):
                    if p[i] > 1 - 1e-9 or p[i] < 1e-9:
                        extra[i], p[i] = round(p[i]), 0.0
            held = j if p[j] > 0 else held if held >= 0 and p[held] > 0 else -1
        if last and held >= 0:
            extra[held] = draw[-1] < p[held]
            over, p[held] = (extra[held] - p[held]) * size[held], 0.0
            for i in choice[np.argsort(-size[choice], kind="stable")]:
                change = size[i] * (1 - 2 * extra[i])
                if i != held and abs(over + change) < abs(over):
                    extra[i], over = 1 - extra[i], over + change
        return rows.assign(copies=rows["copies"] + extra, open=p).drop(columns="order")
    return settle


def mix_sources(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """How often to take each document, so that sources reach their targets.

    ``docs``: id, source, size; ``targets``: source, source_size, target.
    Returns id, source, size, source_size, target and ``copies``. The choice
    depends on the rows alone, so runs over the same rows agree. Documents of
    size 0 are taken as often as their source in whole numbers.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = docs.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    whole = F.floor(ratio + 1e-9)
    part = F.when((F.col("size") > 0) & (ratio - whole > 1e-9), ratio - whole).otherwise(F.lit(0.0))
    groups = F.ceil(F.col("n") / GROUP)
    rows = rows.select("d.source", F.pmod(F.xxhash64("id", "size"), groups).alias("bucket"), "id", "size", "source_size", "target", whole.alias("copies"), part.alias("open"))
    left = targets.agg(F.max(groups)).first()[0] or 1
    settled = []
    while True:
        rows = stored(rows.withColumn("order", F.xxhash64("id", "size", F.lit(left))).groupBy("source", "bucket").applyInPandas(_settle(left == 1), OPEN), "mix")
        settled.append(rows.where("open = 0"))
        if left == 1:
            break
        left = -(-left // GROUP)
        rows = rows.where("open > 0").withColumn("bucket", F.floor(F.col("bucket") / GROUP))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.drop("bucket", "open")


def mix_by_words(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), limit: int = 3,
                 id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Mix documents by their number of words.

    Sources in code-point order, null last, weigh ``weights``, repeated.
    Returns id, source, ``size`` (words; 0 for a null text), ``source_size``,
    ``target``, ``copies`` and ``taken`` (copies times size). Rows without an
    id and repeated rows are documents of their own. An empty table gives an
    empty result.
    """
    sizes = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                               F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    totals = numbered(totals, "place", F.col("source").asc_nulls_last())
    totals = stored(totals.withColumn("weight", F.get(cycle, (F.col("place") % len(weights)).cast("int"))), "sources")
    mixed = mix_sources(sizes, source_targets(totals, limit))
    return mixed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix with weights 1, 2, 3 takes from each document."""
    return mix_by_words(documents(spark, root)).select("doc_id", "size", "source_size", "target", "taken")
