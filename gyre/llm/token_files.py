"""Token ids of documents in compressed files with fast access to single documents.

A folder holds two tables. ``dictionary`` has one zstandard dictionary,
trained on the serialized ids of a sample, and its hash. ``shards`` has, in
ascending order of ids, blocks of documents: the documents' frames back to
back, each compressed by itself with the dictionary, and an index of where
each frame starts. Reading a short document so costs its own bytes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gyre.llm.common import documents, new_folder, steps
from gyre.llm.token_ids import STEP_BYTES, encoder, tokenizer_text

#: Most documents that the dictionary is trained on, and its size.
SAMPLE, DICTIONARY_BYTES = 400, 1 << 16
#: Bytes of frames after which a shard ends, and the most documents in it.
SHARD_BYTES, SHARD_DOCUMENTS = 1 << 20, 10_000
INDEX = "array<struct<doc_id:bigint,n_tokens:bigint,at:bigint>>"


def serialized(ids: bytes) -> bytes:
    """Little-endian ids in two bytes each where all fit, else in four; the first byte tells the width."""
    values = np.frombuffer(ids, "<u4")
    narrow = not len(values) or values.max() < 1 << 16
    return b"\2" + values.astype("<u2").tobytes() if narrow else b"\4" + ids


def restored(data: bytes) -> bytes:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4").tobytes()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for such samples; with too few to train on, the samples themselves serve as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or b"\0" * 8


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, each with ``end_id`` at its end, and write them to a new folder.

    A null text counts as empty. Rows without an id come first; rows that
    repeat an id all stay, side by side. An empty table gives files without documents.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    end = end_id.to_bytes(4, "little")
    # The smallest hashes belong to documents from all over the table, however it is sorted.
    place = F.xxhash64("id")
    last = own.select(place.alias("place")).orderBy("place").limit(SAMPLE).agg(F.max("place")).first()[0]
    sample = [x.text for x in own.where(place <= F.lit(last)).limit(SAMPLE).toLocalIterator()]
    dictionary = train_dictionary([serialized(x + end) for x in encoder(tokenizer)(sample)])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "dictionary_sha256 string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)
        index, frames, size, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            kinds = {"shard": pa.int64(), "first_id": pa.int64(), "last_id": pa.int64(), "n_tokens": pa.int64(), "dictionary_sha256": pa.string(), "frames": pa.binary(),
                     "index": pa.list_(pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("at", pa.int64())]))}
            row = [number, index[0]["doc_id"], index[-1]["doc_id"], sum(x["n_tokens"] for x in index), digest, b"".join(frames), index]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds.values())], list(kinds))

        for batch in steps(batches, "text", STEP_BYTES):
            for key, ids in zip(batch.column("id").to_pylist(), encoder(tokenizer)(batch.column("text"))):
                ids += end
                index.append({"doc_id": key, "n_tokens": len(ids) // 4, "at": size})
                frames.append(squeeze.compress(serialized(ids)))
                size += len(frames[-1])
                if size >= SHARD_BYTES or len(index) >= SHARD_DOCUMENTS:
                    yield close()
                    index, frames, size, number = [], [], 0, number + 1
        if index:
            yield close()

    ordered = own.repartitionByRange("id").sortWithinPartitions("id")
    shards = ordered.mapInArrow(shard, f"shard long, first_id long, last_id long, n_tokens long, dictionary_sha256 string, frames binary, index {INDEX}")
    shards.select(F.spark_partition_id().alias("part"), "*").write.option("compression", "uncompressed").parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str, only: Sequence[int] | None = None) -> DataFrame:
    """Documents from such a folder: doc_id, ``start`` (ids before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits each).

    With ``only``, just the frames of these documents are decompressed.
    """
    shards = spark.read.parquet(f"{path}/shards")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = shards.select("part", "shard", earlier.alias("earlier")).join(parts, "part").select("part", "shard", (F.col("before") + F.col("earlier")).alias("start"))
    if only is not None:
        shards = shards.where(F.exists(F.array(*map(F.lit, only)), lambda x: x.between(F.col("first_id"), F.col("last_id"))) if only else F.lit(False))
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    wanted = None if only is None else set(only)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for start, frames, index, made_with in zip(*(batch.column(c) for c in ("start", "frames", "index", "dictionary_sha256"))):
                if made_with.as_py() != digest:
                    raise ValueError(f"a shard was written with dictionary {made_with}, the folder has {digest}")
                data, start, rows = memoryview(frames.as_buffer()), start.as_py(), []
                index = index.as_py()
                for x, to in zip(index, [*(x["at"] for x in index[1:]), len(data)]):
                    if wanted is None or x["doc_id"] in wanted:
                        rows.append((x["doc_id"], start, x["n_tokens"], restored(expand.decompress(data[x["at"]:to]))))
                    start += x["n_tokens"]
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["doc_id", "start", "n_tokens", "ids"])

    return shards.join(starts, ["part", "shard"]).select("start", "frames", "index", "dictionary_sha256").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_table(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write documents with an end id of 2 to ``path``, and read back their places, lengths and checksums."""
    write_tokens(docs, path, tokenizer_text("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, through files in the shared folder."""
    return token_table(documents(spark, root), new_folder(spark, "tokens"))
