"""Remove passages that an earlier document holds as well.

In a De Bruijn graph of the corpus, every run of 13 words is an edge from its
first to its last twelve. Edges that occur once are left out. What remains of
a document are stretches of repeated edges; they are compacted to paths that
are cut where an edge's hash says so, so that equal passages give equal paths
wherever they stand. Spark then joins paths instead of words: of each path,
and of each edge that several paths share, the smallest document is found, and
goes back to the places where the path occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.llm.common import documents, steps, stored
from gyre.llm.fingerprints import repeated
from gyre.llm.words import MIX, bounds, flat, hashes, mixed, powers, windows

WORDS = 13
#: A path ends after about every so many edges.
PATH = 16
#: Stands for a missing id, which is later than all others.
LAST = (1 << 63) - 1
PATHS = "array<struct<path:bigint,at:int,edges:array<bigint>>>"


def edges(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word within it and hash of each run of k words."""
    data, starts = flat(column)
    row, begin, end = bounds(data, starts)
    first, found = windows(row, hashes(data, begin, end), k)
    return row[first], first - np.searchsorted(row, row[first]), found


def _all_edges(k: int):
    def found(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(edges(x.column("text"), k)[2] for x in steps(iter([batch]), "text"))])
    return found


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _compact(shared, k: int):
    """Each text's number of words and its paths of repeated edges; the text itself only where there are some."""
    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            row, at, found = edges(batch.column("text"), k)
            again = shared.value.of(found)
            row, at, found = row[again], at[again], found[again]
            begin = np.ones(len(row), bool)
            begin[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1) | (found[:-1] % np.uint64(PATH) == 0)
            starts = np.flatnonzero(begin)
            lengths = np.diff(np.r_[starts, len(row)])
            place = np.arange(len(row)) - np.repeat(starts, lengths)
            longest = int(lengths.max(initial=0))
            total = np.add.reduceat(found * powers(int(MIX), longest + 1)[place], starts) if len(starts) else found
            path = mixed(total + lengths.astype(np.uint64)).view(np.int64)
            paths = pa.StructArray.from_arrays(
                [pa.array(path), pa.array(at[starts].astype(np.int32)), pa.ListArray.from_arrays(pa.array(np.r_[starts, len(row)].astype(np.int32)), pa.array(found.view(np.int64)))],
                ["path", "at", "edges"])
            borders = np.searchsorted(row[starts], np.arange(batch.num_rows + 1))
            texts = [x.as_py() or b"" for x in batch.column("text")]
            words = [x.split() for x in texts]
            some = np.diff(borders) > 0
            columns = {
                "id": batch.column("id"), "n_words": pa.array([len(x) for x in words], pa.int64()),
                "text": pa.array([t if s else None for t, s in zip(texts, some)], pa.binary()),
                "kept_sha256": pa.array([None if s else _digest(w) for w, s in zip(words, some)], pa.string()),
                "paths": pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), paths)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return compact


def _edges_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("edges").flatten().to_numpy().view(np.uint64)


def _crossings(shared):
    """The edges that a path has in common with another path."""
    def crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edge, lengths = _edges_of(batch), pc.list_value_length(batch.column("edges")).to_numpy()
            row = np.repeat(np.arange(batch.num_rows), lengths)
            pos = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            met = np.flatnonzero(shared.value.of(edge))
            rows = pa.array(row[met])
            yield pa.RecordBatch.from_arrays([batch.column("path").take(rows), batch.column("first").take(rows), pa.array(pos[met], pa.int32()), pa.array(edge[met].view(np.int64))], ["path", "first", "pos", "edge"])
    return crossings


def _remove(k: int):
    """Cut the words that runs found in earlier documents cover."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            removed, digests = [], []
            for order, text, places in zip(*(batch.column(c) for c in ("order", "text", "places"))):
                words = text.as_py().split()
                change = np.zeros(len(words) + 1, np.int64)
                for place in places.as_py() or []:
                    first = np.full(place["n"], place["first"])
                    for edge in place["earlier"] or []:
                        first[edge["pos"]] = edge["first"]
                    start = place["at"] + np.flatnonzero(first < order.as_py())
                    np.add.at(change, start, 1)
                    np.add.at(change, start + k, -1)
                covered = np.cumsum(change[:-1]) > 0
                removed.append(int(covered.sum()))
                digests.append(_digest([w for w, gone in zip(words, covered.tolist()) if not gone]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(digests, pa.string())], ["id", "n_words", "n_removed", "kept_sha256"])
    return remove


def remove_repeated_passages(docs: DataFrame, k: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text without the runs of k words that also start in a document with a smaller id.

    Runs are judged on the texts as they come. Returns one row for each row of
    ``docs``: id, ``n_words``, ``n_removed`` and ``kept_sha256``, of the kept
    words joined by single spaces. A null text has no words. Rows without an
    id come after all others, and rows that share an id don't take from each
    other. An empty table gives an empty result.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    total = own.agg(F.sum(F.length("text"))).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(repeated(own.select("text"), _all_edges(k), total // 6))
    found = own.mapInArrow(_compact(shared, k), f"id long, n_words long, text binary, kept_sha256 string, paths {PATHS}")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()).withColumn("order", F.coalesce("id", F.lit(LAST))), "passages")

    places = found.select("row", "order", F.inline("paths"))
    paths = stored(places.groupBy("path").agg(F.min("order").alias("first"), F.max("order").alias("last"), F.first("edges").alias("edges")), "paths")
    met = repeated(paths.select("edges"), _edges_of, paths.agg(F.sum(F.size("edges"))).first()[0] or 0)
    edge = paths.select("path", "first", "edges").mapInArrow(_crossings(docs.sparkSession.sparkContext.broadcast(met)), "path long, first long, pos int, edge long")
    several = edge.groupBy("edge").agg(F.min("first").alias("smallest"), F.max("first").alias("largest")).where("smallest < largest").drop("largest")
    earlier = edge.join(several, "edge").where("smallest < first").groupBy("path").agg(F.collect_list(F.struct("pos", F.col("smallest").alias("first"))).alias("earlier"))
    known = paths.select("path", "first", "last", F.size("edges").alias("n")).join(earlier, "path", "left").where("first < last or earlier is not null")
    cut = places.select("row", "order", "path", "at").join(known, "path").where("first < order or exists(earlier, x -> x.first < order)")
    cut = cut.groupBy("row").agg(F.collect_list(F.struct("at", "n", "first", "earlier")).alias("places"))

    texts = found.where("text is not null").select("row", "id", "order", "n_words", "text").join(cut, "row", "left")
    changed = texts.select("id", "order", "n_words", "text", "places").mapInArrow(_remove(k), "id long, n_words long, n_removed long, kept_sha256 string")
    whole = found.where("text is null").select("id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256")
    return changed.unionByName(whole).withColumnRenamed("id", id_col)


def repeated_passages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without passages of earlier ones."""
    return remove_repeated_passages(documents(spark, root))
