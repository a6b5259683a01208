"""Exact copies, near copies and repeated passages against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from gyre.llm import golomb
from gyre.llm.components import components
from gyre.llm.exact_copies import exact_copies
from gyre.llm.fingerprints import repeated
from gyre.llm.passages import remove_repeated_passages
from gyre.llm.shingles import _slot, near_copies, popularity

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id bigint, text string, id string, digest int, `row` int"


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    words = ["the", "Élan", "b.", "漢字", *(f"w{i}" for i in range(300))]
    base = [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 4, 5, 12, 13, 14, 40, 200, 5000)]
    found = [None, "", " \t\n", "one", "One", "É", "é", "same same " * 40, *base, *base[3:], base[6].upper(), base[7] + " end", "start " + base[7]]
    for text in base[4:]:
        for _ in range(6):
            parts = text.split()
            parts[rng.randrange(len(parts))] = "changed"
            found.append("  ".join(parts))
    found += [base[7] + "\n" + base[6], "new words here " + base[6] + " " + base[5]]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "x", 1, 2) for k, v in texts.items()], SCHEMA).repartition(3)


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [0], [0, 0], [5, 5, 9], rng.integers(0, 1 << 40, 5000), rng.integers(0, 50, 300)):
        values = np.sort(np.array(values, np.uint64))
        assert (golomb.decode(golomb.encode(values)) == values).all()


def test_components_are_labelled_by_their_smallest_node(spark):
    links = [(5, 4), (4, 3), (3, 9), (20, 21), (21, 20), (7, 7), *((i, i + 1) for i in range(100, 140))]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {3: 3, 4: 3, 5: 3, 9: 3, 20: 20, 21: 20} | {i: 100 for i in range(100, 141)}


def test_exact_copies(docs, texts):
    groups: dict[str, list[int]] = {}
    for key, text in texts.items():
        groups.setdefault(lower(text or ""), []).append(key)
    want = {k: (max(same), len(same), k == max(same), hashlib.sha256(text.encode()).hexdigest()) for text, same in groups.items() for k in same}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies(docs).collect()}
    assert got == want


def test_near_copies(docs, texts):
    sets = {}
    for key, text in texts.items():
        words = re.findall(WORD, lower(text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in texts}
    for a in texts:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == {k: (len(sets[k]), label[k]) for k in texts}


def test_rare_shingles_are_told_from_common_ones_in_large_tables(spark):
    # Hashes made up for the test: five million that occur once, and one that occurs in each of 5000 sets.
    sets = spark.range(5000).selectExpr("concat(array(7L), transform(sequence(1, 1000), x -> xxhash64(id, x))) as shingles")
    counts = popularity(sets)
    rare = np.array(sets.first().shingles[1:], np.int64)
    slots_log2 = len(counts).bit_length() - 1
    assert np.median(counts[_slot(rare, slots_log2)]) <= 8
    assert counts[_slot(np.array([7]), slots_log2)][0] >= 8 * 12


def test_the_bitmap_of_repeated_hashes_grows_with_the_table(spark):
    # Hashes made up for the test, as if they were few of a table's billion.
    rows = spark.createDataFrame([(x << 50,) for x in (1, 2, 3, 2, 9, 9)], "hash long")
    found = repeated(rows, lambda batch: batch.column("hash").to_numpy().astype(np.uint64), total=10**9)
    assert len(found.bits) * 8 >= 10**9
    assert found.of(np.array([x << 50 for x in (1, 2, 3, 9)], np.uint64)).tolist() == [False, True, False, True]


def test_repeated_passages(docs, texts):
    first: dict[tuple, int] = {}
    words = {k: re.findall(WORD, text or "") for k, text in texts.items()}
    for key, own in words.items():
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i:i + 13]), key)
    want = {}
    for key, own in words.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < key for j in range(i, i + 13)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        want[key] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs).collect()}
    assert got == want


@pytest.mark.parametrize("operator", [exact_copies, near_copies, remove_repeated_passages])
def test_no_rows_and_rows_without_ids(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c", "x", 1, 2), (None, "a b c", "x", 1, 2), (1, "a b c", "x", 1, 2), (1, "a b c", "x", 1, 2)]
    assert operator(spark.createDataFrame(rows, SCHEMA)).count() == 4
