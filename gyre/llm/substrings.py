"""Remove strings of a given length that occur anywhere else in the corpus.

Prefix doubling sorts the places of a corpus by pairs of ranks, that of the
string at the place and that of the string at some offset, and so ranks longer
strings each time, until one is unique or long enough. Here it starts at half the
length and at a sample of places. Every string holds a place that its own bytes
choose, so equal strings are met at equal places, and the half string from such a
place lies in all strings around it: where it occurs once, none of them occurs
again. What remains is ranked at growing offsets, by ever fewer strings at once. A
range of neighbouring strings is settled where all they cover occurs again, or
where what they have in common is unique; only the ends of repeated stretches
come down to single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.llm.common import documents, steps, stored
from gyre.llm.fingerprints import repeated
from gyre.llm.words import flat, hashes, mixed

LENGTH = 200
#: A place is chosen by this many bytes from it on.
SEED = 8
PLACES = "array<struct<at:int,n:int,back:int,half:bigint,around:bigint>>"
#: A range of strings that isn't settled is cut into about so many parts.
PARTS = 5
#: Ranges of strings from ``start`` on, with the bytes that they cover. The first string lies ``back`` bytes before its place.
RANGE = "row long, start int, back int, covered binary, parts array<struct<at:int,n:int,times:bigint>>"
#: Parts of ranges: ``rank`` and ``next`` rank what the strings have in common, ``whole`` what they cover. ``times`` parts have the same bytes.
PART = "row long, start int, at int, n int, back int, times long, rank long, next long, whole long"


def chosen(data: np.ndarray, width: int) -> np.ndarray:
    """For each place: the place among the next ``width`` whose bytes have the smallest hash, the first of equals."""
    n = len(data)
    padded = np.zeros(-(-(n + width) // width) * width + SEED, np.uint8)
    padded[:n] = data
    seeds = np.ndarray(len(padded) - SEED, "<u8", padded, strides=(1,))
    rank = mixed(seeds + np.uint64(1)) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(seeds), dtype=np.uint64)
    # The smallest of a window is that of a block's end and the next one's beginning.
    blocks = rank.reshape(-1, width)
    ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    begins = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return (np.minimum(ends[:n], begins[width - 1:n + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def places(column: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Chosen places of texts: row, first string that chooses it, number of strings, the way from that to the place, and hash of the half string from it on.

    The first strings are counted from the start of the column's first text.
    """
    data, starts = flat(column)
    row = np.repeat(np.arange(len(column)), np.maximum(np.diff(starts) - length + 1, 0))
    first = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b - length + 1) for a, b in zip(starts[:-1], starts[1:]) if b - a >= length)])
    width = length // 2
    place = chosen(data, width)[first] if len(first) else first
    begin = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])][:len(first)])
    return row[begin], first[begin], np.diff(np.r_[begin, len(first)]), place[begin] - first[begin], hashes(data, place[begin], place[begin] + length - width + 1)


def _halves(length: int):
    def found(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(places(x.column("text"), length)[4] for x in steps(iter([batch]), "text"))])
    return found


def _again(shared, length: int):
    """Each text's places whose half string occurs again, with a hash of all bytes that their strings cover."""
    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            data, starts = flat(batch.column("text"))
            found = places(batch.column("text"), length)
            met = shared.value.of(found[4])
            row, first, n, back, half = (x[met] for x in found)
            view = memoryview(data)
            around = hashes(data, first, first + n - 1 + length).view(np.int64)
            found = pa.StructArray.from_arrays(
                [pa.array((first - starts[row]).astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(back.astype(np.int32)), pa.array(half.view(np.int64)), pa.array(around)],
                ["at", "n", "back", "half", "around"])
            borders = np.searchsorted(row, np.arange(batch.num_rows + 1))
            some = np.diff(borders) > 0
            digests = [None if s else hashlib.sha256(view[a:b]).hexdigest() for s, a, b in zip(some, starts[:-1], starts[1:])]
            texts = batch.column("text")
            columns = {"id": batch.column("id"), "n_bytes": pa.array(np.diff(starts)), "text": pa.array([x.as_py() if s else None for s, x in zip(some, texts)], pa.binary()),
                       "kept_sha256": pa.array(digests, pa.string()), "places": pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), found)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return again


def _covered(length: int):
    """Open ranges of strings with the bytes that they cover, each one part."""
    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            for row, text, ranges in zip(*(batch.column(c) for c in ("row", "text", "open"))):
                view, found = memoryview(text.as_buffer()), ranges.values
                at, n = (found.field(c).to_numpy() for c in ("at", "n"))
                own = pa.array([bytes(view[a:b]) for a, b in zip(at.tolist(), (at + n - 1 + length).tolist())], pa.binary())
                parts = pa.StructArray.from_arrays([found.field(c) for c in ("at", "n", "times")], ["at", "n", "times"])
                parts = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32)), parts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), row.as_py())), found.field("at"), found.field("back"), own, parts],
                                                 ["row", "start", "back", "covered", "parts"])
    return covered


def _cut(length: int, width: int):
    """Parts of ranges, cut at every ``width`` bytes before the range's place, with their ranks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "covered"):
            data, starts = flat(batch.column("covered"))
            start, back = (batch.column(c).to_numpy().astype(np.int64) for c in ("start", "back"))
            parts = batch.column("parts").flatten()
            at, n, times = (parts.field(c).to_numpy().astype(np.int64) for c in ("at", "n", "times"))
            of = np.repeat(np.arange(len(start)), pc.list_value_length(batch.column("parts")).to_numpy())
            at -= start[of]
            # Every string, then where the next part begins.
            part = np.repeat(np.arange(len(n)), n)
            place = at[part] + np.arange(len(part)) - np.repeat(np.cumsum(n) - n, n)
            block = (back[of[part]] - place) // width
            begin = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (block[1:] != block[:-1])][:len(part)])
            size = np.diff(np.r_[begin, len(part)])
            part, place, low = part[begin], place[begin], block[begin] * width
            of = of[part]
            # The part may lack strings of its block; what all strings of the block share lies in each of them.
            first, half = starts[of] + back[of] - low, length - length // 2
            last = first - width + 1 + length
            ranks = [hashes(data, a, b).view(np.int64) for a, b in
                     ((first, first + half), (last - half, last), (starts[of] + place, starts[of] + place + size - 1 + length))]
            columns = [start[of], start[of] + place, size, back[of] - place]
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(of)), *(pa.array(x.astype(np.int32)) for x in columns), pa.array(times[part]), *map(pa.array, ranks)],
                                             [x.split()[0] for x in PART.split(", ")])
    return cut


def _repeated_strings(ranges: DataFrame, length: int) -> DataFrame:
    """The strings of open ranges that occur again: (row, at, n)."""
    found, width, still_open = [], length // 2, ranges
    while True:
        width = -(-width // PARTS)
        parts = still_open.mapInArrow(_cut(length, width), PART)
        same = ["rank", "next", "whole", "back", "n"] if width > 1 else ["rank", "next"]
        kinds = parts.groupBy(*same).agg(F.sum("times").alias("times"), F.min(F.struct("row", "start", "at")).alias("one"))
        kinds = stored(kinds if width > 1 else kinds.where("times > 1").drop("one"), "kinds")
        found.append(parts.where("times = 1").join(kinds.where("times > 1").select(*same), same, "left_semi").select("row", "at", "n"))
        if width == 1:
            return reduce(DataFrame.unionByName, found)
        several = kinds.groupBy("rank", "next").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
        still_open = kinds.join(several, ["rank", "next"], "left_semi").groupBy("one.row", "one.start").agg(F.collect_list(F.struct("one.at", "n", "times")).alias("parts"))
        still_open = ranges.drop("parts").join(still_open, ["row", "start"])


def _remove(length: int):
    """Cut the bytes that repeated strings cover."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            removed, spans, digests = [], [], []
            for text, cuts in zip(batch.column("text"), batch.column("cuts")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                if cuts.is_valid:
                    at, n = (cuts.values.field(c).to_numpy() for c in ("at", "n"))
                    np.add.at(change, at, 1)
                    np.add.at(change, at + n - 1 + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0]))
                digests.append(hashlib.sha256(data[~gone]).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return remove


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text without the strings of ``length`` bytes that occur anywhere else, in the same text too.

    Strings are judged on the texts as they come, as UTF-8, and don't reach from
    one text into another. ``length`` is at least 16. Returns one row for each row
    of ``docs``: id, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches removed) and
    ``kept_sha256`` of the remaining bytes. A null text is empty. Repeated rows take
    from each other, rows may lack an id, and an empty table gives an empty result.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))
    total = own.agg(F.sum(F.length("text"))).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(repeated(own.select("text"), _halves(length), total * 4 // length))
    found = own.mapInArrow(_again(shared, length), f"id long, n_bytes long, text binary, kept_sha256 string, places {PLACES}")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "strings")

    place = found.select("row", F.inline("places"))
    # Places with equal surroundings are one kind, of which one is looked at.
    kinds = place.groupBy("half", "around").agg(F.count("*").alias("times"), F.min(F.struct("row", "at", "n", "back")).alias("one"))
    kinds = stored(kinds, "kinds")
    several = kinds.groupBy("half").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
    still_open = kinds.join(several, "half", "left_semi").groupBy("one.row").agg(F.collect_list(F.struct("one.at", "one.n", "one.back", "times")).alias("open"))
    covered = found.select("row", "text").join(still_open, "row").mapInArrow(_covered(length), RANGE)
    single = _repeated_strings(stored(covered, "ranges"), length)
    whole = place.join(kinds.where("times > 1").select("half", "around"), ["half", "around"], "left_semi").select("row", "at", "n")
    cuts = whole.unionByName(single).groupBy("row").agg(F.collect_list(F.struct("at", "n")).alias("cuts"))

    result = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    changed = found.where("text is not null").select("row", "id", "n_bytes", "text").join(cuts, "row", "left").mapInArrow(_remove(length), result)
    none = F.lit(0).cast("long")
    same = found.where("text is null").select("id", "n_bytes", none.alias("n_removed"), none.alias("n_spans"), "kept_sha256")
    return changed.unionByName(same).withColumnRenamed("id", id_col)


def repeated_strings_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur elsewhere."""
    return remove_repeated_strings(documents(spark, root))
