"""Nearest neighbours of vectors by cross-polytope hashing.

A fast pseudo-rotation (random signs, then a Hadamard transform, three times)
turns each vector's direction; the signed axis nearest to the result is its
hash. Several rotations give several tables, and a query also looks into the
buckets of its next nearest axes. In large tables a bucket is a pair of axes of
two rotations; a query then looks into its best pairs. What it meets there is
ranked by its exact distance, bucket by bucket.

How many buckets a query looks into is measured: some queries are compared with
all vectors first, and their true neighbours tell how far one has to look. Where
hashing would meet more vectors than there are, as with many dimensions and no
near neighbours, all queries are compared with all vectors instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gyre.llm.common import stored

#: Rotations, each with a table of buckets of its own.
TABLES = 12
#: Queries whose true neighbours are found first, and the share of these that must lie in probed buckets.
MEASURED, RECALL = 64, 0.97
#: Buckets of a table that a query may look into at least, however few there are.
LEAST_PROBES = 16
#: Vectors a bucket is meant to hold; with more vectors, buckets get finer.
BUCKET = 512
#: Vectors of one bucket that one task compares at once; larger buckets are split.
SPLIT = 20_000
#: Queries that one step compares with a bucket.
STEP = 128


def rotations(dimension: int) -> np.ndarray:
    """Random signs for three Hadamard steps of each table, and of the finer second hash."""
    size = 1 << max(1, (dimension - 1).bit_length())
    return np.random.default_rng(7).choice([-1.0, 1.0], (2, TABLES, 3, size))


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Vectors after sign changes and Hadamard transforms, padded to a power of two."""
    n, size = len(vectors), signs.shape[-1]
    out = np.zeros((n, size))
    out[:, :vectors.shape[1]] = vectors
    for step in signs:
        out *= step
        half = 1
        while half < size:
            pairs = out.reshape(n, size // (2 * half), 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            half *= 2
        out /= np.sqrt(size)
    return out


def _sides(turned: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n signed axes nearest to each vector, and its components along them."""
    sides = np.concatenate([turned, -turned], 1)
    best = np.argsort(-sides, 1, kind="stable")[:, :n]
    return best, np.take_along_axis(sides, best, 1)


def buckets(vectors: np.ndarray, signs: np.ndarray, table: int, fine: int, probes: int) -> np.ndarray:
    """The ``probes`` best buckets of each vector in one table, or all if there are fewer.

    A bucket is a signed axis; with ``fine`` over 0, a pair of it and one of
    the first ``fine`` signed axes of a second rotation. The best pairs are
    those with the largest sum of the vector's components along both.
    """
    first, along = _sides(rotated(vectors, signs[0, table]), probes)
    if not fine:
        return first
    second, beside = _sides(rotated(vectors, signs[1, table])[:, :fine], probes)
    i, j = np.indices((first.shape[1], second.shape[1])).reshape(2, -1)
    # The pair of the i-th and j-th best axes has (i + 1) * (j + 1) - 1 others that are no worse.
    i, j = (x[(i + 1) * (j + 1) <= probes] for x in (i, j))
    best = np.argsort(-(along[:, i] + beside[:, j]), 1, kind="stable")[:, :probes]
    return np.take_along_axis(first[:, i] * (2 * fine) + second[:, j], best, 1)


def needed_probes(queries: np.ndarray, neighbours: np.ndarray, signs: np.ndarray, fine: int) -> int | None:
    """Buckets to look into in each table so that RECALL of these pairs of query and neighbour meet.

    None if a query would then meet more vectors than there are.
    """
    if not len(queries):
        return 1
    most = max(LEAST_PROBES, 2 * signs.shape[-1] * max(1, 2 * fine) // TABLES)
    queries, neighbours = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (queries, neighbours))
    places = np.full(len(queries), np.inf)
    for table in range(TABLES):
        met = buckets(queries, signs, table, fine, most) == buckets(neighbours, signs, table, fine, 1)
        places = np.minimum(places, np.where(met.any(1), met.argmax(1) + 1, np.inf))
    needed = np.sort(places)[int(np.ceil(RECALL * len(places))) - 1]
    return int(needed) if needed < np.inf else None


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest other vectors of each query, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``,
    the distance; ties go to the smaller id. Vectors that are null, zero, of
    another length than most, or hold a null, infinite or undefined component
    take no part, nor do rows without an id. Of equal vectors only the k + 1
    smallest ids are compared, as no other can be among the k nearest. A query
    with fewer than k vectors in its buckets is compared with all, and so is
    every query where hashing can't find RECALL of the neighbours.
    Rows that share an id are no neighbours of each other, and the id counts
    by its nearest vector.
    An empty table gives an empty result.
    """
    value = F.col(vector_col).cast("array<double>").alias("vector")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    own = stored(vectors.select(F.col(id_col).cast("long").alias("id"), value, F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & sound), "vectors")
    length = own.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not length:
        return own.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    own = own.where(F.size("vector") == length.n)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = stored(own.withColumn("place", place).where(F.col("place") <= k + 1).select("id", "vector"), "index")
    queries = own.where("asks").select("id", "vector")

    signs, size = rotations(length.n), index.count()
    fine = min(signs.shape[-1], int(size / (2 * signs.shape[-1]) / BUCKET / 2))

    def among_all(asked: DataFrame) -> DataFrame:
        """The k nearest of all vectors, which are compared in blocks."""
        blocks = index.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(size // SPLIT + 1)).cast("int"))
        spread = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(size // SPLIT))))
        return _ranked(spread.groupBy("part").cogroup(blocks.groupBy("part")).applyInPandas(_closest(k), "query_id long, id long, score double"), k)

    measured = queries.orderBy(F.xxhash64("id"), "id").limit(MEASURED)
    pairs = (among_all(measured).join(index, "id").select("query_id", F.col("vector").alias("neighbour"))
             .join(F.broadcast(measured.withColumnRenamed("id", "query_id")), "query_id").select("vector", "neighbour").collect())
    probes = needed_probes(np.array([x.vector for x in pairs]), np.array([x.neighbour for x in pairs]), signs, fine)
    if probes is None:
        return among_all(queries).select("query_id", "rank", F.col("id").alias(id_col), "score")

    def keyed(probes: int):
        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                flat = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                for table in range(TABLES):
                    found = buckets(flat / np.linalg.norm(flat, axis=1, keepdims=True), signs, table, fine, probes)
                    rows = pa.array(np.repeat(np.arange(batch.num_rows), found.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), table, np.int32)), pa.array(found.ravel()), batch.column("id").take(rows), batch.column("vector").take(rows)], ["table", "bucket", "id", "vector"])
        return hashed

    schema = "table int, bucket long, id long, vector array<double>"
    entries = index.mapInArrow(keyed(1), schema)
    asked = queries.mapInArrow(keyed(probes), schema)
    parts = entries.groupBy("table", "bucket").agg(F.ceil(F.count("*") / SPLIT).alias("parts"))
    parts = stored(parts.join(asked.select("table", "bucket").distinct(), ["table", "bucket"], "left_semi"), "buckets")
    entries = entries.join(parts, ["table", "bucket"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop("parts")
    asked = asked.join(parts, ["table", "bucket"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    keys = ["table", "bucket", "part"]
    found = asked.groupBy(*keys).cogroup(entries.groupBy(*keys)).applyInPandas(_closest(k), "query_id long, id long, score double")
    found = stored(_ranked(found, k), "neighbours")

    short = found.groupBy("query_id").count().where(F.col("count") == k).select(F.col("query_id").alias("id"))
    rest = queries.join(short, "id", "left_anti")
    complete = found.join(short.select(F.col("id").alias("query_id")), "query_id").unionByName(among_all(rest))
    return complete.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.groupBy("query_id", "id").agg(F.min("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= k)


def _closest(k: int):
    """The k closest entries of one bucket for each query in it, by exact distance in double precision."""
    def closest(asked: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "id": [], "score": []}
        if len(asked) and len(entries):
            order = np.argsort(entries["id"].to_numpy(), kind="stable")
            ids, points = entries["id"].to_numpy()[order], np.stack(entries["vector"].to_numpy()[order])
            squares = (points ** 2).sum(1)
            for at in range(0, len(asked), STEP):
                block = asked.iloc[at:at + STEP]
                vectors = np.stack(block["vector"].to_numpy())
                # A matrix product tells nearly how far all are; who may be among the k nearest is measured exactly.
                near = squares - 2 * vectors @ points.T
                own = block["id"].to_numpy()[:, None] == ids
                near[own] = np.inf
                limit = np.partition(near, min(k, len(ids)) - 1, 1)[:, min(k, len(ids)) - 1]
                limit = limit + 1e-9 * (squares.max() + (vectors ** 2).sum(1))
                for query, vector, row, most in zip(block["id"], vectors, near, limit):
                    some = np.flatnonzero((row <= most) & (row < np.inf))
                    distance = np.sqrt(((points[some] - vector) ** 2).sum(1))
                    best = np.argsort(distance, kind="stable")[:k]
                    out["query_id"] += [query] * len(best)
                    out["id"] += ids[some[best]].tolist()
                    out["score"] += distance[best].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "id": "int64", "score": "float64"})
    return closest


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
