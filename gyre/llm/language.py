"""Language of a text by a string kernel.

Two texts are as similar as they share byte n-grams of one to three bytes
(the blended spectrum, by presence). A sample of texts stands for the whole
kernel (Nyström landmarks), and kernel ridge regression learns each language
against all others. The kernel is a product of presence vectors, so landmarks
and regression weights multiply into one matrix from n-grams to languages,
by which batches of texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gyre.llm.common import documents, steps
from gyre.llm.words import flat, lower

#: Places of n-grams in a presence vector: bytes, pairs, and triples by hash.
PLACES = 256 + (1 << 16) + (1 << 16)
#: Most texts to learn from, of one language and together, and landmarks among them.
PER_LANGUAGE, SAMPLE, LANDMARKS = 300, 3000, 256
#: Texts compared with the landmarks at once.
BLOCK = 64
RIDGE = 0.01
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # places x languages
    bias: np.ndarray

    def score(self, presence: list[np.ndarray]) -> np.ndarray:
        """A row of regression values for each text's n-gram places."""
        ends = np.cumsum([len(x) for x in presence])
        sums = np.add.reduceat(self.weights[np.concatenate(presence)], np.r_[0, ends[:-1]])
        return sums / np.sqrt([[len(x)] for x in presence]) + self.bias


def ngram_places(data: np.ndarray) -> np.ndarray:
    """Places of all n-grams that occur in a text's bytes, each once. The text counts as between two line ends."""
    a = np.r_[np.uint8(10), data, np.uint8(10)].astype(np.uint32)
    seen = np.zeros(PLACES, bool)
    seen[a] = True
    pairs = (a[:-1] << np.uint32(8)) | a[1:]
    seen[256 + pairs] = True
    triples = (pairs[:-1] << np.uint32(8) | a[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    seen[256 + (1 << 16) + triples] = True
    return np.flatnonzero(seen)


def places_of(column: pa.Array) -> list[np.ndarray]:
    data, starts = flat(column)
    data = lower(data)
    return [ngram_places(data[a:b]) for a, b in zip(starts[:-1], starts[1:])]


def unit_rows(bits: np.ndarray) -> np.ndarray:
    """Packed presence vectors as rows of length one."""
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    rows /= np.sqrt(rows.sum(1, keepdims=True))
    return rows


def fit(bits: np.ndarray, labels: list[str]) -> Model:
    """Kernel ridge regression over Nyström landmarks, one language against the rest.

    Only the landmarks are unpacked as a whole; the other texts meet them in
    blocks, so memory hardly grows with the sample.
    """
    languages = sorted(set(labels))
    marks = unit_rows(bits[np.linspace(0, len(bits) - 1, min(LANDMARKS, len(bits))).astype(int)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = np.concatenate([unit_rows(bits[i:i + BLOCK]) @ marks.T for i in range(0, len(bits), BLOCK)]) @ root
    targets = np.array([[1.0 if x == y else -1.0 for y in languages] for x in labels])
    share = np.array([1 / labels.count(x) for x in labels])[:, None]
    mean, middle = (share * features).sum(0) / share.sum(), (share * targets).sum(0) / share.sum()
    centred = features - mean
    gram = (share * centred).T @ centred + RIDGE * np.eye(centred.shape[1])
    solved = np.linalg.solve(gram, (share * centred).T @ (targets - middle))
    return Model(languages, (marks.T @ (root @ solved)).astype(np.float32), middle - mean @ solved)


def learn(labelled: DataFrame) -> Model | None:
    """Learn from (text, label, order): the first PER_LANGUAGE texts of each label, SAMPLE in all. None without any.

    Repeated rows count once. Texts are read for the chosen rows only.
    """
    place = F.row_number().over(Window.partitionBy("label").orderBy("order"))
    first = labelled.select("label", "order").withColumn("place", place).where(F.col("place") <= PER_LANGUAGE)
    sample = first.groupBy("label", "order").agg(F.min("place").alias("place")).orderBy("place", "order", "label").limit(SAMPLE)

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            bits = [np.packbits(np.isin(np.arange(PLACES), x)).tobytes() for x in places_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), *(batch.column(x) for x in ("label", "order", "place"))], ["bits", "label", "order", "place"])

    chosen = labelled.join(F.broadcast(sample), ["label", "order"]).select("text", "label", "order", "place")
    packed = chosen.mapInArrow(presence, "bits binary, label string, order long, place int").groupBy("place", "order", "label").agg(F.min("bits").alias("bits"))
    rows = sorted(packed.collect(), key=lambda x: (x.place, x.order, x.label))
    if not rows:
        return None
    return fit(np.stack([np.frombuffer(x.bits, np.uint8) for x in rows]), [x.label for x in rows])


def identify_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """Predict each text's language; learns from rows where ``learn_from`` holds and the label isn't null.

    Returns one row for each row of ``docs``: id, ``lang_pred`` and ``score``
    between 0 and 1. A text that is null or has no letter is ``und`` with
    score 0, as is every text when there is nothing to learn from. Labels and
    ids decide which rows are learnt from and nothing else.
    """
    text = F.col(text_col).cast("binary").alias("text")
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters")
    labelled = docs.where(learn_from & F.col(label_col).isNotNull() & letters)
    model = learn(labelled.select(text, F.col(label_col).cast("string").alias("label"), F.xxhash64(id_col, text_col).alias("order")))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        for batch in steps(batches, "text"):
            names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            rows = np.flatnonzero(batch.column("letters").to_numpy(zero_copy_only=False))
            if found and len(rows):
                values = np.exp(4 * found.score(places_of(batch.column("text").take(pa.array(rows)))))
                names[rows] = np.array(found.languages, object)[values.argmax(1)]
                scores[rows] = values.max(1) / values.sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names, pa.string()), pa.array(scores)], [id_col, "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text, letters).mapInArrow(predict, f"`{id_col}` long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents; one in four, by id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(documents(spark, root), learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
