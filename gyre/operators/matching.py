"""One person behind several accounts that share no e-mail, found by names, phone and address.

Pairs that share a blocking key are compared field by field. How often a field
agrees between strangers is measured on random pairs; how often it agrees
between records of one person, and how many pairs are such, is learned by
expectation maximisation from the counts of all patterns of agreement.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gyre.functions import clean

FIELDS = ["first", "last", "address", "zip", "city", "phone"]
#: How two values compare: one of them missing, different, one letter apart, equal.
MISSING, LEVELS = -1, 3
#: Candidates agree in all fields of one of these keys; of the street address only the beginning.
KEYS = [("last", "zip"), ("last", "street"), ("first", "last", "city")]
STREET = 6
ROUNDS = 100


def people(customers: DataFrame) -> DataFrame:
    """Fields that tell people apart, of customer documents: in lower case, null when blank."""
    address = F.col("defaultAddress")
    found = {"first": F.col("firstName"), "last": F.col("lastName"), "address": address["address1"], "zip": address["zip"],
             "city": address["city"], "phone": F.coalesce(clean(F.col("phone")), address["phone"])}
    return customers.select(F.col("id").alias("record_id"), *[F.lower(clean(c)).alias(name) for name, c in found.items()])


def _level(name: str) -> Column:
    a, b = F.col(f"a.{name}"), F.col(f"b.{name}")
    return F.when(a.isNull() | b.isNull(), MISSING).when(a == b, 2).when(F.levenshtein(a, b, 1) >= 0, 1).otherwise(0).alias(name)


def _compared(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a.record_id").alias("record_id"), F.col("b.record_id").alias("match_id"), *map(_level, FIELDS))


def candidates(records: DataFrame) -> DataFrame:
    """Compared pairs of records that share a blocking key; each pair once.

    First names that differ tell apart a household, whose people share all else.
    """
    keyed = records.withColumn("street", F.substring("address", 1, STREET))
    keys = [F.when(F.forall(F.array(*names), lambda x: x.isNotNull()), F.concat_ws("\u0000", F.lit(str(i)), *names)) for i, names in enumerate(KEYS)]
    keyed = keyed.select(F.explode(F.array_compact(F.array(*keys))).alias("key"), F.struct("record_id", *FIELDS).alias("r"))
    a, b = keyed.select("key", F.col("r").alias("a")), keyed.select("key", F.col("r").alias("b"))
    return _compared(a.join(b, "key").where("a.record_id < b.record_id")).where("first <> 0").dropDuplicates(["record_id", "match_id"])


def strangers(records: DataFrame, n: int) -> DataFrame:
    """About ``n`` compared pairs of records, drawn by hashes of their ids."""
    def dealt(side: str) -> DataFrame:
        return records.select(F.pmod(F.xxhash64("record_id", F.lit(side)), F.lit(max(n, 1))).alias("slot"), F.struct("record_id", *FIELDS).alias(side))
    return _compared(dealt("a").join(dealt("b"), "slot").where("a.record_id <> b.record_id"))


def _patterns(compared: DataFrame) -> np.ndarray:
    """Levels of each field and number of pairs, for each pattern; there are at most 4 ** fields."""
    return np.array(compared.groupBy(*FIELDS).count().collect(), np.int64).reshape(-1, len(FIELDS) + 1)


def _chances(levels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Chance of each field's level, from weighted patterns; none is quite impossible."""
    found = np.stack([[weights[column == k].sum() for k in range(LEVELS)] for column in levels.T]) + 0.1
    return found / found.sum(1, keepdims=True)


def _likelihood(levels: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Chance of each pattern; a missing value tells nothing."""
    each = chances[np.arange(levels.shape[1]), np.maximum(levels, 0)]
    return np.where(levels == MISSING, 1.0, each).prod(1)


def learned_scores(pairs: np.ndarray, random: np.ndarray, n_records: int) -> np.ndarray:
    """Probability, for each pattern of ``pairs``, that both records are one person.

    Strangers with equal names are many where names are common: how many pairs
    of strangers to expect with a pattern follows from the number of all pairs.
    """
    levels, n = pairs[:, :-1], pairs[:, -1]
    apart = _likelihood(levels, _chances(random[:, :-1], random[:, -1]))
    apart *= n_records * (n_records - 1) / 2
    same, matches = np.tile([0.05, 0.15, 0.8], (len(FIELDS), 1)), float(n_records)
    for _ in range(ROUNDS):
        together = matches * _likelihood(levels, same)
        score = together / (together + apart)
        same, matches = _chances(levels, n * score), max((n * score).sum(), 1e-6)
    return score


def matched_people(records: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of records judged to be one person: (record_id, match_id, score), the smaller id first.

    ``records`` come from :func:`people`. ``score`` is the estimated probability,
    at least ``least``. Records that agree in no blocking key aren't compared.
    An empty table, or one without candidates, gives no pairs.
    """
    found = candidates(records)
    n = records.count()
    pairs, random = _patterns(found), _patterns(strangers(records, n))
    scores = learned_scores(pairs, random, n).tolist() if len(pairs) else []
    table = [(*map(int, x[:-1]), s) for x, s in zip(pairs, scores) if s >= least]
    known = records.sparkSession.createDataFrame(table, ", ".join([*(f"{x} int" for x in FIELDS), "score double"]))
    return found.join(F.broadcast(known), FIELDS).select("record_id", "match_id", "score")
