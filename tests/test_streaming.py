"""Streaming loads: restart-safe, no repeated gift keys, same current table as batch."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F

from gyre.plans import gifts as gift_plans
from gyre.plans import store_orders
from gyre.sources import read_table
from gyre.streaming import gift_stream, orders_merge


def _land_in_chunks(spark, root, landing, n=4):
    orders = read_table(spark, root, "shop_orders")
    lo, hi = orders.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
    chunk = F.least(F.floor((F.unix_micros("landed_at") - F.lit(lo)) * n / F.lit(hi - lo + 1)), F.lit(n - 1))
    orders = orders.withColumn("_c", chunk)
    for i in range(n):
        orders.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(landing)
        time.sleep(1.1)
        yield i


def test_gift_stream_restarts_without_repeating_keys(spark, sf_tiny, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i in _land_in_chunks(spark, sf_tiny, landing):
        if i in (1, 3):
            gift_stream.start_gift_stream(spark, landing, sf_tiny, out, ckpt,
                                          max_files_per_trigger=1).awaitTermination()
    gifts = gift_stream.stream_gifts(spark, out)
    n = gifts.count()
    assert n > 0
    assert gifts.groupBy("shopify_order_id", "shopify_line_item_id").count().where("count > 1").count() == 0
    contacts = spark.read.parquet(f"{out}/contacts")
    assert contacts.where("email_id is not null and last_name is not null").count() > 0
    gift_stream.start_gift_stream(spark, landing, sf_tiny, out, ckpt).awaitTermination()
    assert gift_stream.stream_gifts(spark, out).count() == n
    loaded = read_table(spark, sf_tiny, "erp_donations").select("shopify_order_id", "shopify_line_item_id")
    assert gifts.join(loaded, ["shopify_order_id", "shopify_line_item_id"], "left_semi").count() == 0
    batch = gift_plans.gift_sync(spark, sf_tiny).select("shopify_order_id", "shopify_line_item_id")
    missing = batch.join(gifts, ["shopify_order_id", "shopify_line_item_id"], "left_anti")
    assert missing.count() == 0


def test_orders_merge_equals_batch_current_orders(spark, sf_tiny, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for i in _land_in_chunks(spark, sf_tiny, landing):
        if i in (0, 3):
            orders_merge.start_orders_merge(spark, landing, out, ckpt,
                                            max_files_per_trigger=1).awaitTermination()
    merged = orders_merge.current_table(spark, out).select("order_id", "landed_at", "status", "n_rows")
    batch = store_orders.current_orders(spark, sf_tiny).select("order_id", "landed_at", "status", "n_rows")
    assert merged.count() == batch.count()
    assert merged.exceptAll(batch).count() == 0


def test_a_replayed_batch_changes_nothing_and_others_keep_their_partitions(spark, sf_tiny, scratch):
    orders = read_table(spark, sf_tiny, "shop_orders")
    few = orders.limit(1)
    written = {}
    orders_merge.merge_batch(orders, 0, spark, scratch, written)
    before = orders_merge.current_table(spark, scratch)
    n, rows = before.count(), before.agg(F.sum("n_rows")).first()[0]
    for _ in range(2):
        orders_merge.merge_batch(few, 1, spark, scratch, written)
        after = orders_merge.current_table(spark, scratch)
        assert (after.count(), after.agg(F.sum("n_rows")).first()[0]) == (n, rows + 1)
    assert [len(list((Path(scratch) / "current_orders").glob(f"bucket=*/v={v}"))) for v in (1, 2)] == [1, 0]


def test_arriving_versions_are_told_by_their_keys_alone(spark):
    rows = lambda *found: spark.createDataFrame(found, "order_id string, day string, status_key string").selectExpr("order_id", "timestamp(day) as landed_at", "status_key")
    versions = rows(("a", "2024-01-02", "PAID"), ("a", "2024-01-02", "PENDING"), ("b", "2024-01-02", "PAID"), ("c", "2024-01-02", "PAID"), (None, "2024-01-02", "PAID"))
    seen = rows(("b", "2024-01-03", "PAID"), ("c", "2024-01-02", "REFUNDED"))
    found = gift_stream.arriving_versions(versions, seen).select("order_id", "status_key").collect()
    assert {tuple(x) for x in found} == {("a", "PAID"), ("c", "PAID"), (None, "PAID")}


def test_a_gift_batch_reads_its_documents_twice_however_many_tables_it_writes(spark, sf_tiny, scratch):
    orders = read_table(spark, sf_tiny, "shop_orders")
    earlier, later = orders.where("landed_at < '2025-01-01'"), orders.where("landed_at >= '2025-01-01'")
    gift_stream.gift_batch(earlier, 0, spark, sf_tiny, scratch)
    cached = gift_stream.stream_gifts(spark, scratch).persist()
    n, read = cached.count(), spark.sparkContext.accumulator(0)

    def noted(row):
        read.add(1)
        return row

    gift_stream.gift_batch(spark.createDataFrame(later.rdd.map(noted), later.schema), 1, spark, sf_tiny, scratch)
    assert read.value == 2 * later.count()
    assert cached.count() > n > 0
    cached.unpersist()
    counters = spark.read.parquet(f"{scratch}/batch_counters").orderBy("batch_id").collect()
    assert [c.rows_read for c in counters] == [x.distinct().count() for x in (earlier, later)]
