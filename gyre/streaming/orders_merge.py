"""Keep a typed current-orders table up to date from a stream of landed order pages.

The table is partitioned by a hash of the order id. A micro-batch is reduced to
one candidate per order and merged with the partitions that its orders lie in,
no others: the newer version wins whatever the arrival order, and row counts add
up. Each merge writes a partition anew as version ``v=<batch_id>`` beside the one
it read, so a batch that is replayed reads what it read before and writes the same
rows, and readers take the highest version of each partition. Rows whose fields
cannot be typed go to a quarantine folder per batch and still count as landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gyre.functions import lenient_decimal, parse_instant
from gyre.functions.numbers import MONEY
from gyre.operators.orders import order_quarantine
from gyre.sources.schemas import SCHEMAS

CURRENT_COLUMNS = ["order_id", "landed_at", "status", "test", "processed_at", "total_amount",
                   "n_lines", "n_rows"]
CURRENT = ("order_id string, landed_at timestamp, status string, test boolean, processed_at timestamp, "
           f"total_amount {MONEY}, n_lines bigint, n_rows bigint, bucket int, v bigint")
# Partitions of the table; a table keeps the number it was begun with.
BUCKETS = 64
# Versions of a partition that a run keeps of those it wrote, for readers and for a batch that is replayed.
KEPT_VERSIONS = 3


def typed_orders(rows: DataFrame) -> DataFrame:
    """Typed order header of landed rows."""
    return rows.select(
        F.col("id").alias("order_id"), "landed_at",
        F.col("displayFinancialStatus").alias("status"),
        F.coalesce(F.col("test"), F.lit(False)).alias("test"),
        parse_instant(F.col("processedAt")).alias("processed_at"),
        lenient_decimal(F.col("totalPriceSet.shopMoney.amount")).alias("total_amount"),
        F.size(F.coalesce(F.col("lineItems.edges"), F.array())).cast("bigint").alias("n_lines"),
        F.lit(1).cast("bigint").alias("n_rows"))


def merge_current(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge typed rows into the current table: newest version per id, row counts summed.

    One aggregation per order id, combined map-side: an order landed many
    times in one batch never gathers its copies in one task.
    """
    rows = typed_orders(batch)
    if previous is not None:
        rows = previous.select(*CURRENT_COLUMNS).unionByName(rows)
    cols = [c for c in CURRENT_COLUMNS if c != "n_rows"]
    ordering = F.struct(
        F.coalesce(-F.unix_micros("landed_at"), F.lit(2**63 - 1)).alias("l"),
        F.col("status").isNotNull().alias("s0"), F.col("status").alias("s"),
        (-F.col("n_rows")).alias("n"), F.xxhash64(*cols).alias("h"))
    return (rows.groupBy("order_id")
            .agg(F.min_by(F.struct(*cols), ordering).alias("_cur"),
                 F.sum("n_rows").cast("bigint").alias("n_rows"))
            .select("_cur.*", "n_rows")
            .select(*CURRENT_COLUMNS))


def _bucket() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int")


def _newest(spark: SparkSession, table: str, before: int, buckets: set[int] | None = None) -> DataFrame | None:
    """The newest version below ``before`` of the given partitions, or of all."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/bucket=*/v=*")
    newest: dict[int, int] = {}
    for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []:
        place = status.getPath()
        bucket, v = (int(x.getName().split("=")[1]) for x in (place.getParent(), place))
        if v < before and (buckets is None or bucket in buckets):
            newest[bucket] = max(v, newest.get(bucket, v))
    paths = [f"{table}/bucket={b}/v={v}" for b, v in newest.items()]
    return spark.read.schema(CURRENT).option("basePath", table).parquet(*paths) if paths else None


def _drop_superseded(spark: SparkSession, table: str, written: dict[int, list[int]], touched: set[int], batch_id: int) -> None:
    """Delete versions that this run wrote itself and that newer ones have replaced."""
    for bucket in touched:
        versions = written.setdefault(bucket, [])
        versions.append(batch_id)
        if len(versions) > KEPT_VERSIONS:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/bucket={bucket}/v={versions.pop(0)}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def merge_batch(batch: DataFrame, batch_id: int, spark: SparkSession, out: str, written: dict[int, list[int]]) -> None:
    table = f"{out.rstrip('/')}/current_orders"
    touched = {r[0] for r in batch.select(F.col("id").alias("order_id")).select(_bucket()).distinct().collect()}
    merged = merge_current(_newest(spark, table, batch_id, touched), batch)
    (merged.withColumn("bucket", _bucket()).withColumn("v", F.lit(batch_id)).hint("rebalance", "bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "v").parquet(table))
    (order_quarantine(batch).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").parquet(f"{out.rstrip('/')}/order_quarantine/batch_id={batch_id}"))
    _drop_superseded(spark, table, written, touched, batch_id)


def start_orders_merge(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["shop_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    written: dict[int, list[int]] = {}
    writer = (reader.parquet(landing).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: merge_batch(df, bid, spark, out, written)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, out: str) -> DataFrame:
    """The current-orders table as the last finished batch left it."""
    latest = _newest(spark, f"{out.rstrip('/')}/current_orders", 2 ** 62)
    if latest is None:
        raise FileNotFoundError(out)
    return latest.select(*CURRENT_COLUMNS)
