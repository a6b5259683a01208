"""Link near copies: documents whose word shingles overlap by a Jaccard similarity of 0.75 or more.

The documents' overlaps are the product of the incidence matrix of documents
and shingles with its transpose. Three bounds that follow from the set sizes
keep the product small, and none loses a link. A linked document shares three
quarters of its shingles with another, so shingles that occur once don't
count, and documents with too many of them have no link. Of the others, two
linked documents meet in one of their first shingles in any common order, here
from rare to common; documents that meet, through others if need be, form a group. Within a group
the product is computed in blocks, and overlaps below the bound are dropped.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.llm import golomb
from gyre.llm.common import documents, steps, stored
from gyre.llm.components import components
from gyre.llm.fingerprints import repeated
from gyre.llm.words import bounds, flat, hashes, lower, windows

WORDS = 5
#: Shingles in one block of a group's product.
BLOCK = 1 << 17
#: Most slots in which shingles are counted by their hash, to tell common from rare ones, and slots that one task counts.
MAX_SLOTS_LOG2, RANGE_LOG2 = 26, 16
#: Shingles that a task sends to be counted at once.
SENT = 1 << 20
#: Cells of the product that are counted at once.
CELLS = 1 << 20


def shingle_sets(column: pa.Array, k: int = WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's different runs of k words; a shorter text is one run, one without words none."""
    data, starts = flat(column)
    data = lower(data)
    row, begin, end = bounds(data, starts)
    word = hashes(data, begin, end)
    first, found = windows(row, word, k)
    borders = np.searchsorted(row[first], np.arange(len(column) + 1))
    words = np.searchsorted(row, np.arange(len(column) + 1))
    sets = [np.unique(found[a:b]) for a, b in zip(borders[:-1], borders[1:])]
    for i in np.flatnonzero((np.diff(words) > 0) & (np.diff(words) < k)):
        digest = hashlib.blake2b(word[words[i]:words[i + 1]].tobytes(), digest_size=8).digest()
        sets[i] = np.frombuffer(digest, np.uint64)
    return sets


def _all_shingles(batch: pa.RecordBatch) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"))])


def _candidates(shared, percent: int):
    """Each document's set size and digest; with them, where a link is possible, its repeated shingles."""
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            sizes, digests, kept = [], [], []
            for found in shingle_sets(batch.column("text")):
                again = found[shared.value.of(found)]
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                kept.append(again.view(np.int64) if len(found) and 100 * len(again) >= percent * len(found) else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(kept, pa.list_(pa.int64()))], ["id", "n", "digest", "shingles"])
    return candidates


def _slot(shingles: np.ndarray, slots_log2: int) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - slots_log2)).astype(np.int64)


def popularity(sets: DataFrame) -> np.ndarray:
    """How often each slot's shingles occur in (shingles), as eight times the logarithm to base 2.

    There are about as many slots as shingles, so that a rare one seldom shares
    its slot; with too few, all would look common.
    """
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    slots_log2 = min(MAX_SLOTS_LOG2, max(RANGE_LOG2, total.bit_length()))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column("shingles").flatten().to_numpy()
            for at in range(0, len(shingles), SENT):
                slots = np.sort(_slot(shingles[at:at + SENT], slots_log2)).astype(np.uint64)
                borders = np.searchsorted(slots, np.arange((1 << slots_log2 - RANGE_LOG2) + 1, dtype=np.uint64) << np.uint64(RANGE_LOG2))
                parts = [(k, slots[a:b] & np.uint64((1 << RANGE_LOG2) - 1)) for k, (a, b) in enumerate(zip(borders[:-1], borders[1:])) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int64()), pa.array([golomb.encode(x) for _, x in parts], pa.binary())], ["part", "code"])

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << RANGE_LOG2, np.int64)
        for code in rows["code"]:
            total += np.bincount(golomb.decode(code).astype(np.int64), minlength=len(total))
        return pd.DataFrame({"part": [key[0]], "counts": [np.round(8 * np.log2(np.maximum(total, 1))).astype(np.uint8).tobytes()]})

    found = np.zeros((1 << slots_log2 - RANGE_LOG2, 1 << RANGE_LOG2), np.uint8)
    for row in sets.select("shingles").mapInArrow(send, "part long, code binary").groupBy("part").applyInPandas(count, "part long, counts binary").toLocalIterator():
        found[row.part] = np.frombuffer(row.counts, np.uint8)
    return found.ravel()


def _meeting(shared, percent: int):
    """The shingles in which a document meets every document that it can be linked with, rare ones first.

    A linked document lacks at most n - ceil(n * percent / 100) of the other's
    shingles, those that occur once among them.
    """
    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots_log2 = len(shared.value).bit_length() - 1
        for batch in batches:
            ids, found = [], []
            for key, n, shingles in zip(batch.column("id").to_pylist(), batch.column("n").to_pylist(), batch.column("shingles")):
                own = shingles.values.to_numpy()
                most = n + (-n * percent) // 100 - (n - len(own)) + 1
                found.append(own[np.lexsort((own, shared.value[_slot(own, slots_log2)]))[:most]])
                ids.append(np.full(len(found[-1]), key))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(found), pa.int64())], ["id", "shingle"])
    return meeting


def _links(percent: int):
    """Links within one block of documents, or between two; of each component, as many as hold it together."""
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id").reset_index(drop=True)
        size, ids, total = rows["n"].to_numpy(), rows["id"].to_numpy(), len(rows)
        lengths = rows["shingles"].str.len().to_numpy()
        column = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True)[1]
        row = np.repeat(np.arange(total), lengths)
        order = np.argsort(column, kind="stable")
        by_column, starts = row[order], np.searchsorted(column[order], np.arange(column.max() + 2))
        width = np.diff(starts)
        ends = np.cumsum(lengths)
        root = np.arange(total)
        out = []
        at = 0
        while at < total:
            # As many rows of the product as fit: each entry of a row meets all documents that hold its shingle.
            cost = np.cumsum([width[column[e - n:e]].sum() for e, n in zip(ends[at:at + 64], lengths[at:at + 64])])
            to = at + max(1, int(np.searchsorted(cost, CELLS)))
            mine = column[ends[at] - lengths[at]:ends[min(to, total) - 1]]
            to, counts = min(to, total, at + 64), width[mine]
            place = np.repeat(starts[mine] - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
            cell = np.repeat(row[ends[at] - lengths[at]:ends[to - 1]] - at, counts) * total + by_column[place]
            overlap = np.bincount(cell, minlength=(to - at) * total).reshape(to - at, total)
            either = size[at:to, None] + size[None] - overlap
            for a, b in zip(*np.nonzero((100 * overlap >= percent * either) & (np.arange(total) > np.arange(at, to)[:, None]))):
                x, y = root[a + at], root[b]
                if x != y:
                    root[root == max(x, y)] = min(x, y)
                    out.append((ids[a + at], ids[b]))
            at = to
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")
    return links


def near_copies(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked when their shared shingles are at least
    ``percent`` of all their different ones. Returns one row for each row of
    ``docs``: id, ``n_shingles`` and ``component_id``, the smallest id that
    links reach. Texts without words, or null, have no shingles and no links.
    Rows without an id form no groups: their ``component_id`` is null. Rows
    that repeat an id are linked with each other's near copies. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    total = own.agg(F.sum(F.length("text"))).first()[0] or 0
    shared = spark.sparkContext.broadcast(repeated(own.select("text"), _all_shingles, total // 6, texts="text"))
    sets = stored(own.mapInArrow(_candidates(shared, percent), "id long, n long, digest binary, shingles array<long>"), "sets")

    # Equal sets are one class; the product only sees the class's first document.
    classes = stored(sets.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first")), "classes")
    firsts = sets.where("shingles is not null").join(classes.select("digest", F.col("first").alias("id")), ["digest", "id"]).dropDuplicates(["id", "digest"])
    firsts = stored(firsts.select("id", "n", "shingles"), "firsts")
    common = spark.sparkContext.broadcast(popularity(firsts))
    meeting = firsts.mapInArrow(_meeting(common, percent), "id long, shingle long")
    centre = meeting.groupBy("shingle").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    groups = components(meeting.join(centre, "shingle").select(F.col("id").alias("a"), "b"))
    groups = stored(groups, "groups")

    # Sizes of linked documents differ by no more than the bound allows. In a group of several blocks, documents
    # are classed by size, and a block only meets those of its own class and of the next.
    member = groups.join(firsts.select(F.col("id").alias("node"), "n", F.size("shingles").alias("own")), "node")
    large = member.groupBy("component").agg(F.sum("own").alias("all")).where(F.col("all") > BLOCK).select("component", F.lit(True).alias("large"))
    ratio = 1.0001 * math.log(100 / percent) if percent < 100 else 1e-9
    size = F.when(F.col("large"), F.floor(F.log("n") / ratio)).otherwise(0)
    member = stored(member.join(large, "component", "left").select(F.col("node").alias("id"), "component", "own", size.alias("size")), "members")
    blocks = member.groupBy("component", "size").agg(F.ceil(F.sum("own") / BLOCK).alias("blocks"))
    for near, name in ((0, "same"), (1, "next"), (-1, "last")):
        member = member.join(blocks.select("component", (F.col("size") - near).alias("size"), F.col("blocks").alias(name)), ["component", "size"], "left")
    block = F.pmod(F.xxhash64("id"), "same")

    def meets(name: str, first: Column, x: Callable[[Column], Column], y: Callable[[Column], Column]) -> Column:
        others = F.when(F.col(name) > 0, F.sequence(F.lit(0), F.col(name) - 1)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(others, lambda o: F.struct(first.alias("size"), F.lit(name == "same").alias("same"), x(o).cast("long").alias("x"), y(o).cast("long").alias("y")))

    meeting = F.concat(meets("same", F.col("size"), lambda o: F.least(block, o), lambda o: F.greatest(block, o)),
                       meets("next", F.col("size"), lambda o: block, lambda o: o), meets("last", F.col("size") - 1, lambda o: o, lambda o: block))
    member = member.select("id", "component", F.explode(meeting).alias("pair"))
    pairs = firsts.join(member, "id").select("component", "pair", "id", "n", "shingles")
    linked = components(pairs.groupBy("component", "pair").applyInPandas(_links(percent), "a long, b long"))

    found = classes.join(linked.withColumnRenamed("node", "first"), "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sets.select("id", "n", "digest").join(found, "digest", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def near_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(documents(spark, root))
