"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept and is written before
the next one reads it. What a stage kept on disk for itself goes when the next
one begins. In every stage a null text counts as empty, repeated rows count each
time, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.llm.common import documents, drop, noted, stored
from gyre.llm.exact_copies import exact_copies
from gyre.llm.mixing import mix_by_words
from gyre.llm.packing import pack_documents
from gyre.llm.shingles import near_copies
from gyre.llm.toxicity import held_out, without_toxic


#: Tells rows apart that share an id or have none.
ROW = "__row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each that stays the same: that of their file and their place in it.

    Rows that don't come from files are stored with a number.
    """
    try:
        rows = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    except AnalysisException:
        return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "stage")
    files = sorted(x[0] for x in rows.select("__file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(zip(files, range(len(files)))), "__file string, __number long")
    return rows.join(F.broadcast(numbers), "__file").withColumn(ROW, F.expr("shiftleft(__number, 40) + __at")).drop("__file", "__at", "__number")


#: Folders that earlier stages made for themselves.
_left: list[str] = []


def _stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage, which first frees what earlier ones left and ``docs`` doesn't read."""
    @wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        drop(spark, _left, docs.inputFiles())
        with noted(_left):
            return work(spark, docs, root)
    return stage


@_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that aren't scored as toxic."""
    return without_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"), ~held_out())


@_stage
def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id."""
    rows = _numbered(docs)
    found = exact_copies(rows, id_col=ROW).join(rows.select(ROW, "doc_id"), ROW)
    stays = found.groupBy("text_sha256").agg(F.max(F.struct("doc_id", ROW))[ROW].alias(ROW))
    return rows.join(stays, ROW, "left_semi").select(*docs.columns)


@_stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies; a document without words is a group of its own."""
    rows = _numbered(docs)
    stays = near_copies(rows, id_col=ROW).where(F.col("component_id") == F.col(ROW))
    return rows.join(stays, ROW, "left_semi").select(*docs.columns)


@_stage
def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows = _numbered(docs)
    times = mix_by_words(rows, id_col=ROW).where("copies > 0").select(ROW, F.sequence(F.lit(1), F.col("copies")).alias("__copies"))
    return rows.join(times, ROW).withColumn("__copies", F.explode("__copies")).select(*docs.columns)


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all documents in sequences of 4096 ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after another."""
    docs, outputs = documents(spark, root), []
    for name, stage in STAGES:
        found = stage(spark, docs, root)
        with noted(outputs):
            docs = stored(found, name.replace(" ", "-"))
        drop(spark, outputs, docs.inputFiles())
    return docs
