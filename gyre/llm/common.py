"""Tables kept in the cluster's shared folder, and row numbers over sorted tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gyre.session import checkpoint_dir

#: Bytes of text that one step of a Python task works on at once; a longer text is a step of its own.
STEP_BYTES = 1 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder, removed when the application ends."""
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(place)
    for folders in _noting:
        folders.append(path)
    return path


#: Lists that note the folders made at the moment.
_noting: list[list[str]] = []


@contextmanager
def noted(folders: list[str]) -> Iterator[None]:
    """Adds the folders that are made inside to ``folders``, so that :func:`drop` can free them early."""
    _noting.append(folders)
    try:
        yield
    finally:
        _noting.remove(folders)


def drop(spark: SparkSession, folders: list[str], read: list[str]) -> None:
    """Deletes noted folders that hold none of the files ``read``, and takes them off the list."""
    for path in [x for x in folders if not any(f"{x}/" in file for file in read)]:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
        folders.remove(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame, written once to the shared folder and read from there.

    Later steps read the same rows however often they run, so a lost executor
    costs a re-read, and values such as partition numbers stay fixed.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def steps(batches: Iterator[pa.RecordBatch], column: str, most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose ``column`` (text or binary) holds about ``most`` bytes."""
    for batch in batches:
        begin = size = 0
        for row, value in enumerate(batch.column(column)):
            size += len(value.as_buffer() or b"") if value.is_valid else 0
            if size >= most:
                yield batch.slice(begin, row + 1 - begin)
                begin, size = row + 1, 0
        if begin < batch.num_rows:
            yield batch.slice(begin)


def parted(df: DataFrame, *order: Column) -> DataFrame:
    """The frame dealt out by ranges of ``order`` and stored, with its range number as ``part``."""
    return stored(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """The frame with ``name``, each row's place from 0 in ``order``; no task sees more than one range."""
    ranges = parted(df, *order)
    before = (ranges.groupBy("part").count()
              .select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before")))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return ranges.withColumn(name, place).join(before, "part").withColumn(name, F.col(name) + F.col("before")).drop("part", "before")
