"""Incremental gift loading from landed order pages read as a stream.

``readStream`` over the landing folder (explicit schema, files in landing
order) feeds ``foreachBatch``. Each micro-batch:

1. keeps the rows that become the current version of their order when they
   arrive (a later landed_at than any row seen before, or a tie with a
   smaller status);
2. turns those that pass the gift gate into gift rows (tip folded), keeps the
   earliest version per gift key inside the batch;
3. drops every key already loaded (ERP snapshot) or written by an earlier
   batch, links contacts (existing, written earlier, or new), and
4. writes gifts, new contacts, seen versions and counters, each into the
   ``batch_id`` folder of its table, overwriting that folder.

Spark's checkpoint records finished batches, so a restart resumes after the
last one; a batch replayed after a failure overwrites its own partition and
reads only earlier partitions, so it writes the same rows again and nothing
is lost or doubled. An order first seen unpaid gets its gifts when a paid
copy arrives, with that copy's amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gyre.functions.numbers import MONEY
from gyre.operators import loads as L
from gyre.operators import orders as O
from gyre.sources import read_table
from gyre.sources.schemas import SCHEMAS

STREAM_GIFT_COLUMNS = ["shopify_order_id", "shopify_line_item_id", "donor_customer_id",
                       "contact_is_new", "donation_date", "amount", "currency", "donation_type",
                       "includes_tip", "financial_status"]

_VERSIONS = "versions"
_GIFTS = "gifts"
_CONTACTS = "contacts"
_COUNTERS = "batch_counters"

# What a new contact is written with, from its newest order in the batch.
_DONOR = ["first_name", "last_name", "email", "phone", "donor_type"]


# Columns read back, given outright: a batch that writes no rows leaves a folder without files.
WRITTEN = {
    _VERSIONS: "order_id string, landed_at timestamp, status_key string, batch_id bigint",
    _CONTACTS: ("name string, shopify_customer_id string, first_name string, last_name string, email_id string, phone string, "
                "donor_type string, batch_id bigint"),
    _GIFTS: ("shopify_order_id string, shopify_line_item_id string, donor_customer_id string, contact_is_new boolean, "
             f"donation_date string, amount {MONEY}, currency string, donation_type string, includes_tip boolean, "
             "financial_status string, contact string, shopify_order_name string, campaign string, tier string, "
             f"donor_email string, amount_presentment {MONEY}, currency_presentment string, batch_id bigint"),
}


def _part(out: str, name: str) -> str:
    return f"{out.rstrip('/')}/{name}"


def _earlier(spark: SparkSession, out: str, name: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (None when nothing was written yet)."""
    path = _part(out, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return spark.read.schema(WRITTEN[name]).parquet(path).where(F.col("batch_id") < batch_id)


def _write(rows: DataFrame, out: str, name: str, batch_id: int) -> None:
    """Write a batch's rows of one table into the batch's own folder.

    Writing through the table's folder would make Spark drop every cached frame
    that reads the table, and work it out again for each table that follows.
    """
    rows.write.mode("overwrite").parquet(f"{_part(out, name)}/batch_id={batch_id}")


def arriving_versions(versions: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Versions (order_id, landed_at, status_key) that are the current one of their order when they arrive."""
    rows = versions.groupBy("order_id", "landed_at").agg(F.min("status_key").alias("status_key"))
    if seen is not None:
        last = (seen.groupBy(F.col("order_id").alias("_sid"))
                .agg(F.min_by(F.struct("landed_at", "status_key"),
                              F.struct((-F.unix_micros("landed_at")).alias("t"), "status_key"))
                     .alias("_last")))
        rows = (rows.join(last, rows.order_id == last._sid, "left")
                .where(F.col("_last").isNull()
                       | (F.col("landed_at") > F.col("_last.landed_at"))
                       | ((F.col("landed_at") == F.col("_last.landed_at"))
                          & (F.col("status_key") < F.col("_last.status_key"))))
                .drop("_sid", "_last"))
    return rows


def _different_rows(batch: DataFrame) -> DataFrame:
    """Keys of the batch's rows without byte-equal copies, told apart by a hash so that no document is shuffled."""
    return batch.select(F.col("id").alias("order_id"), "landed_at", F.coalesce(F.col("displayFinancialStatus"), F.lit("")).alias("status_key"),
                        F.xxhash64(F.to_json(F.struct(*batch.columns))).alias("content")).distinct()


# Largest number of batch keys sent to every task to narrow a history table.
MAX_BROADCAST_KEYS = 1_000_000


def _narrow(history: DataFrame, key: str, batch_keys: DataFrame) -> DataFrame:
    """Rows of a growing history table whose ``key`` occurs in this batch.

    Histories (loaded gift keys, contacts) grow with every run while a batch
    is small: a broadcast semi-join on the batch's keys (after checking their
    count) scans the history without shuffling it, and the joins that follow
    work on batch-sized sets.
    """
    keys = batch_keys.select(F.col(batch_keys.columns[0]).alias("_k")).distinct()
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return history.join(keys, history[key] == keys._k, "left_semi")


def gift_batch(batch: DataFrame, batch_id: int, spark: SparkSession, root: str, out: str,
               start: str = O.DEFAULT_START) -> None:
    """Process one micro-batch of landed order rows (see module doc)."""
    # Documents are wide: the gate and the gift lines are worked out inside each row, and only
    # keys and finished gift rows are shuffled, once each.
    rows = _different_rows(batch).persist()
    versions = rows.select("order_id", "landed_at", "status_key").distinct()
    seen = _earlier(spark, out, _VERSIONS, batch_id)
    if seen is not None:
        seen = _narrow(seen, "order_id", rows.select("order_id"))
    arriving = arriving_versions(versions, seen)
    headers = O.order_header(batch, read_table(spark, root, "gift_products"))
    kept = (O.kept_headers(O.in_run_window(headers, start))
            .withColumn("donor_email", L.donor_email())
            .withColumn("donor", F.struct(*[O.donor_columns()[c].alias(c) for c in _DONOR]))
            .withColumn("processed", O.instant_or_oldest(F.col("processed_at"))))
    gifts = O.gift_rows(kept, "fold", keep=["donor_email", "donor", "processed", "landed_at"])
    gifts = gifts.join(arriving.withColumnRenamed("landed_at", "_landed"),
                       F.col("shopify_order_id").eqNullSafe(F.col("order_id")) & F.col("landed_at").eqNullSafe(F.col("_landed"))
                       & (F.col("financial_status") == F.col("status_key")), "left_semi")
    first = Window.partitionBy("shopify_order_id", "shopify_line_item_id").orderBy(
        "landed_at", "financial_status")
    gifts = (gifts.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
             .drop("_rn", "landed_at")).persist()
    loaded = read_table(spark, root, "erp_donations").select("shopify_order_id", "shopify_line_item_id")
    done = _earlier(spark, out, _GIFTS, batch_id)
    if done is not None:
        loaded = loaded.unionByName(done.select("shopify_order_id", "shopify_line_item_id"))
    loaded = _narrow(loaded, "shopify_order_id", gifts.select("shopify_order_id"))
    new = L.without_loaded(gifts, loaded)
    contacts = read_table(spark, root, "erp_contacts").select("name", "shopify_customer_id")
    made = _earlier(spark, out, _CONTACTS, batch_id)
    if made is not None:
        contacts = contacts.unionByName(made.select("name", "shopify_customer_id"))
    contacts = _narrow(contacts, "shopify_customer_id",
                       gifts.where(F.col("donor_customer_id") != "").select("donor_customer_id"))
    known = L.contact_by_key(contacts)
    key = L.contact_key(F.col("donor_customer_id"), F.col("shopify_order_id"))
    both = new.join(known, key == F.col("_cid"), "left").drop("_cid")
    planned = (both
               .withColumn("contact_is_new", F.col("existing_contact").isNull())
               .withColumn("contact", F.coalesce(F.col("existing_contact"), L.new_contact_name(key)))
               .withColumn("contact_key", key)).persist()
    try:
        _write(planned.select(*STREAM_GIFT_COLUMNS, "contact", "shopify_order_name", "campaign", "tier",
                              "donor_email", "amount_presentment", "currency_presentment"), out, _GIFTS, batch_id)
        made_now = (planned.where("contact_is_new")
                    .groupBy("contact", "contact_key")
                    .agg(F.max("donor_customer_id").alias("donor_customer_id"),
                         F.max_by("donor", F.struct("processed", "shopify_order_id")).alias("donor")))
        _write(made_now.select(F.col("contact").alias("name"),
                               F.when(F.col("donor_customer_id") != "", F.col("donor_customer_id"))
                               .alias("shopify_customer_id"), "donor.first_name", "donor.last_name",
                               F.col("donor.email").alias("email_id"), "donor.phone", "donor.donor_type"), out, _CONTACTS, batch_id)
        _write(versions, out, _VERSIONS, batch_id)
        _write(planned.agg(F.count(F.lit(1)).alias("gifts_created"),
                           F.count_if(F.col("contact_is_new")).alias("gift_rows_with_new_contact"))
               .withColumn("rows_read", F.lit(rows.count())), out, _COUNTERS, batch_id)
    finally:
        for frame in (planned, gifts, rows):
            frame.unpersist()
        # Frames that others have cached from these tables must not hide the new rows.
        for name in (_GIFTS, _CONTACTS, _VERSIONS, _COUNTERS):
            spark.catalog.refreshByPath(_part(out, name))


def start_gift_stream(spark: SparkSession, landing: str, root: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the incremental gift load over a landing folder of order pages."""
    reader = spark.readStream.schema(SCHEMAS["shop_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing)

    def load(batch: DataFrame, batch_id: int) -> None:
        # In the stream's own session, cached frames take as many partitions, and so tasks and files, as their rows need.
        batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        gift_batch(batch, batch_id, spark, root, out)

    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(load))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_gifts(spark: SparkSession, out: str) -> DataFrame:
    """All gift rows the stream wrote so far."""
    return spark.read.schema(WRITTEN[_GIFTS]).parquet(_part(out, _GIFTS))
