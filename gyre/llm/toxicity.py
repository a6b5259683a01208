"""Toxicity of a text from the average of its subword embeddings.

A text is the set of its words' byte n-grams (three to five bytes, a word's
ends included), so a line repeated a thousand times counts once. Their embeddings are averaged and a linear softmax over the
two classes judges the average; embeddings and softmax are trained together.
A misspelling that training never saw shares most n-grams, and so most of its
vector, with the word it comes from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.llm.common import documents, steps
from gyre.llm.words import flat, lower

#: Embeddings are kept by the n-gram's hash.
BUCKETS_LOG2 = 17
SIZES = (3, 4, 5)
DIMENSIONS = 8
#: Most texts of each class to learn from.
PER_CLASS = 1500
EPOCHS, BATCH, RATE = 20, 64, 60.0
SPACE = np.uint8(32)


@dataclass
class Model:
    logits: np.ndarray  # each embedding's part in the difference of the two classes
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Each text's probability of being toxic."""
        averages = np.array([self.logits[x].mean() if len(x) else 0.0 for x in bags(column)], float)
        return 1 / (1 + np.exp(-np.clip(averages + self.bias, -50, 50)))


def subwords(column: pa.Array) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Start of each text among the n-grams, and for each size the n-grams' buckets and whether they lie in one word."""
    data, starts = flat(column)
    data = lower(data)
    data = np.where((data >= 9) & (data <= 13), SPACE, data)
    text = np.r_[np.insert(data, starts[:-1], SPACE), np.full(max(SIZES), SPACE)]
    n = len(text) - max(SIZES)

    def grams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        code, inner = text[:n].astype(np.uint64), np.ones(n, bool)
        for k in range(1, max(SIZES)):
            code = code | text[k:n + k].astype(np.uint64) << np.uint64(8 * k)
            if k + 1 in SIZES:
                yield (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKETS_LOG2)).astype(np.int64), inner
            inner = inner & (text[k:n + k] != SPACE)

    return starts[:-1] + np.arange(len(column)), grams()


def bags(column: pa.Array) -> list[np.ndarray]:
    """The different buckets of each text."""
    starts, grams = subwords(column)
    found = list(grams)
    return [np.unique(np.concatenate([bucket[a:b][inner[a:b]] for bucket, inner in found])).astype(np.uint32)
            for a, b in zip(starts, [*starts[1:], None])]


def fit(texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Train embeddings and softmax over small batches, in steps that shorten with the gradients seen.

    All embeddings share one step length; steps of their own would give rare
    n-grams, which chance ties to a class, as much weight as telling ones.
    """
    draw = np.random.default_rng(0)
    n = 1 << BUCKETS_LOG2
    embedding = draw.normal(0, 0.1, (n, DIMENSIONS)).astype(np.float32)
    softmax, bias = draw.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen, seen_softmax, seen_bias = 1e-8, np.full_like(softmax, 1e-8), np.full_like(bias, 1e-8)
    for _ in range(EPOCHS):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            row = np.repeat(np.arange(len(rows)), [len(texts[i]) for i in rows])
            bucket, share = np.concatenate([texts[i] for i in rows]), np.concatenate([np.full(len(texts[i]), 1 / max(1, len(texts[i]))) for i in rows])
            vectors = embedding[bucket] * share[:, None]
            average = np.stack([np.bincount(row, v, len(rows)) for v in vectors.T], 1)
            values = np.exp(average @ softmax + bias)
            error = values / values.sum(1, keepdims=True)
            error[np.arange(len(rows)), toxic[rows]] -= 1
            error *= weight[rows][:, None] / weight[rows].sum()
            # With two classes the errors are opposite, so all gradients of embeddings point along one direction.
            step, along = np.bincount(bucket, share * error[row, 1], n), softmax[:, 1] - softmax[:, 0]
            seen += step @ step * (along @ along)
            for value, gradient, squares in ((softmax, average.T @ error, seen_softmax), (bias, error.sum(0), seen_bias)):
                squares += gradient ** 2
                value -= 0.1 * RATE * gradient / np.sqrt(squares)
            embedding -= (RATE * step / np.sqrt(seen))[:, None] * along
    return Model(embedding @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def learn(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from docs (id, text) and labels (id, toxic), PER_CLASS of each class at most. None without any.

    Of documents that share an id, one is learnt from.
    """
    labels = labels.where("id is not null and toxic in (0, 1)")
    sizes = {x.toxic: x["count"] for x in labels.groupBy("toxic").count().collect()}
    clean, toxic = (labels.where(F.col("toxic") == x).select("id", "toxic").orderBy(F.xxhash64("id"), "id").limit(PER_CLASS) for x in (0, 1))
    sample = clean.unionByName(toxic).distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            bits = [x.tobytes() for x in bags(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("toxic"), pa.array(bits, pa.binary())], ["id", "toxic", "buckets"])

    chosen = docs.join(F.broadcast(sample), "id").select("id", "toxic", "text")
    packed = chosen.mapInArrow(pack, "id long, toxic int, buckets binary").groupBy("id", "toxic").agg(F.min("buckets").alias("buckets"))
    rows = sorted(packed.collect(), key=lambda x: (x.id, x.toxic))
    if not rows:
        return None
    toxic = np.array([x.toxic for x in rows])
    # Clean texts outnumber toxic ones; by the root of their number, they don't drown them.
    weight = np.array([np.sqrt(sizes[x]) / (toxic == x).sum() for x in toxic])
    return fit([np.frombuffer(x.buckets, np.uint32) for x in rows], toxic, weight)


def score_with(model: Model | None, column: pa.Array) -> np.ndarray:
    return model.score(column) if model else np.zeros(len(column))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model | None:
    """Learn from ``labels`` (id, label 0 or 1) in rows where ``learn_from`` holds; other labels are left out."""
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return learn(own, labels.where(learn_from).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic")))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Score each text's toxicity, as ``labels`` mark it.

    Returns one row for each row of ``docs``: id, ``score`` (the probability
    of label 1) and ``predicted``, 1 from a score of 0.5. A null text counts
    as empty; an empty text has the score of a text about which nothing is
    known. With nothing to learn from, every score is 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels, learn_from, id_col, text_col, label_col))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            score = score_with(model.value, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [id_col, "score", "predicted"])

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return own.mapInArrow(judge, f"`{id_col}` long, score double, predicted int")


def without_toxic(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a score under 0.5."""
    model = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels, learn_from, id_col, text_col, label_col))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, text_col):
            yield batch.filter(pa.array(score_with(model.value, batch.column(text_col).cast(pa.binary())) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """One document in five, by id, that labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents."""
    found = score_toxicity(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
