"""Repeated strings against a count of every string, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from gyre.llm.substrings import remove_repeated_strings

SCHEMA = "doc_id bigint, text string, `row` int, places string, id int"


def expected(texts: list[str | None], length: int) -> list[tuple]:
    data = [(x or "").encode() for x in texts]
    found = Counter(x[i:i + length] for x in data for i in range(len(x) - length + 1))
    rows = []
    for own in data:
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if found[own[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(x and not y for x, y in zip(gone, [False, *gone]))
        rows.append((len(own), sum(gone), spans, hashlib.sha256(bytes(x for x, y in zip(own, gone) if not y)).hexdigest()))
    return rows


@pytest.mark.parametrize("length", [16, 50, 200])
def test_repeated_strings(spark, length):
    rng = random.Random(length)
    words = ["the", "Élan", "漢字", *(f"w{i}" for i in range(500))]
    base = [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 30, 60, 60, 200, 900)]
    texts = [None, "", "a", "x" * length, "x" * (length + 1), "y" * 3000, "ab" * 700, "abc" * 70 + "abd" + "abc" * 70, *base, base[2], base[5]]
    for _ in range(40):
        text = rng.choice(base[2:])
        a = rng.randrange(len(text) // 2)
        cut = text[a:a + rng.randrange(length // 2, 3 * length)]
        texts.append("".join(rng.choice(words) for _ in range(rng.randrange(20))) + cut + rng.choice(["", "!", " end " + rng.choice(base)[:length]]))
    for _ in range(20):
        edited = list(base[5])
        for _ in range(4):
            edited[rng.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    docs = spark.createDataFrame([(i, x, 1, "other", 2) for i, x in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: tuple(r[1:]) for r in remove_repeated_strings(docs, length).collect()}
    assert got == dict(enumerate(expected(texts, length)))


def test_no_rows_and_rows_without_ids(spark):
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c " * 50, 1, "x", 2)] * 2 + [(1, None, None, None, None)]
    assert sorted(r.n_removed for r in remove_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()) == [0, 300, 300]
