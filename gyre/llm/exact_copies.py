"""Exact copies of texts, found by an exchange of compressed fingerprints.

Every partition sends the sorted fingerprints of its texts, Golomb-coded, to
the owners of the fingerprint ranges. An owner sees which fingerprints occur
more than once and answers with a bitmap of its range. With the bitmaps, the
partitions tell their unique texts from suspects, and only suspects are
shuffled, with their bytes, to be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.llm.common import documents, stored
from gyre.llm.fingerprints import repeated

#: Only A to Z change their case before texts are compared.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _normal(text: pa.BinaryScalar) -> bytes:
    return (text.as_py() or b"").translate(LOWER)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(_normal(x)).digest() for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary())], ["id", "digest"])


def _fingerprints(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(x[:8] for x in digests), ">u8").astype(np.uint64)


def _suspects(shared: Broadcast):
    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_normal(x) for x in batch.column("text")]
            digests = [hashlib.sha256(x).digest() for x in texts]
            columns = [batch.column("id"), pa.array(digests, pa.binary()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "normal"]).filter(pa.array(shared.value.of(_fingerprints(digests))))
    return suspects


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: the row that stays of its group of equal texts.

    Texts are equal when they are the same after lower-casing A to Z; a null
    text counts as empty. Returns one row for each row of ``docs``: the id,
    ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and
    ``text_sha256``. Rows without an id count in ``group_size`` but stay only
    where no row of the group has one. Rows that repeat both id and text say
    the same. Other columns are not read. An empty table gives an empty result.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    marks = stored(own.mapInArrow(_digests, "id long, digest binary"), "digests")
    shared = docs.sparkSession.sparkContext.broadcast(repeated(marks.select("digest"), lambda x: _fingerprints(x.column("digest").to_pylist()), marks.count()))
    suspects = own.mapInArrow(_suspects(shared), "id long, digest binary, normal binary")
    groups = (suspects.groupBy("digest", "normal").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").drop("normal"))
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return marks.join(groups, "digest", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(documents(spark, root))
