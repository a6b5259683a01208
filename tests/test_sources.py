"""Raw API pages read back to exactly the landed table rows."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from gyre.sources import read_json_pages, read_json_pages_with_rejects, read_table
from gyre.sources.landed import PAGE_CONNECTIONS


def _write_pages(table, name: str, path: str) -> None:
    """One page per landed_at value: {"data": {<conn>: {"edges": [{"node": …}]}}, "landed_at": …}."""
    conn = PAGE_CONNECTIONS[name]
    node_cols = [c for c in table.columns if c != "landed_at"]
    node = F.struct(F.struct(*node_cols).alias("node"))
    pages = (table.groupBy("landed_at").agg(F.collect_list(node).alias("edges"))
             .select(F.struct(F.struct(F.col("edges").alias("edges")).alias(conn)).alias("data"),
                     "landed_at"))
    pages.write.json(path)


def _assert_same_rows(left, right) -> None:
    assert left.count() == right.count()
    assert left.exceptAll(right).count() == 0
    assert right.exceptAll(left).count() == 0


def test_order_pages_round_trip(spark, sf_tiny, scratch):
    orders = read_table(spark, sf_tiny, "shop_orders")
    path = os.path.join(scratch, "order_pages")
    _write_pages(orders, "shop_orders", path)
    back = read_json_pages(spark, path, "shop_orders")
    assert back.schema == orders.schema
    _assert_same_rows(back, orders)


def test_product_and_customer_pages_round_trip(spark, sf_tiny, scratch):
    for name in ("shop_products", "shop_customers"):
        table = read_table(spark, sf_tiny, name)
        path = os.path.join(scratch, name)
        _write_pages(table, name, path)
        _assert_same_rows(read_json_pages(spark, path, name), table)


def test_null_nodes_and_unreadable_pages_are_dropped(spark, scratch):
    path = os.path.join(scratch, "pages")
    os.makedirs(path)
    good = {"data": {"orders": {"edges": [
        {"node": {"id": "gid://shopify/Order/1", "name": "#1", "lineItems": {"edges": []}}},
        {"node": None},
    ]}}, "landed_at": "2024-05-01T10:00:00Z"}
    with open(os.path.join(path, "page-1.json"), "w") as f:
        f.write(json.dumps(good) + "\n")
        # A truncated page, as a failed download would leave it.
        f.write('{"data": {"orders": {"edges": [{"node": {"id": "gid://shopify/Or\n')
    rows = read_json_pages(spark, path, "shop_orders").collect()
    assert [r.id for r in rows] == ["gid://shopify/Order/1"]
    assert rows[0].landed_at is not None


def test_unreadable_pages_are_kept_as_rejects(spark, scratch):
    path = os.path.join(scratch, "pages")
    os.makedirs(path)
    good = {"data": {"customers": {"edges": [{"node": {"id": "gid://shopify/Customer/9", "state": "ENABLED"}}]}},
            "landed_at": "2024-05-01T10:00:00Z"}
    with open(os.path.join(path, "page-1.json"), "w") as f:
        f.write(json.dumps(good) + "\n")
        # A page cut off mid-way, made up for the test.
        f.write('{"data": {"customers": {"edges": [{"node": {"id": \n')
    nodes, rejects = read_json_pages_with_rejects(spark, path, "shop_customers")
    assert [r.id for r in nodes.collect()] == ["gid://shopify/Customer/9"]
    bad = rejects.collect()
    assert len(bad) == 1 and bad[0].file.endswith("page-1.json") and bad[0].reason == "unreadable page"


def test_collection_pages(spark, scratch):
    path = os.path.join(scratch, "collections")
    os.makedirs(path)
    # Made-up collection pages: two nodes, one null node, one node without image.
    page = {"data": {"collections": {"edges": [
        {"node": {"id": "gid://shopify/Collection/1", "title": "Shirts", "handle": "shirts",
                  "sortOrder": "BEST_SELLING", "image": {"url": "https://img.example/1.png", "altText": None}}},
        {"node": None},
        {"node": {"id": "gid://shopify/Collection/2", "title": "Gifts", "handle": "gifts"}},
    ]}}, "landed_at": "2024-06-01T00:00:00Z"}
    with open(os.path.join(path, "page-1.json"), "w") as f:
        f.write(json.dumps(page) + "\n")
    rows = sorted(read_json_pages(spark, path, "shop_collections").collect(), key=lambda r: r.id)
    assert [(r.id, r.handle, r.sortOrder) for r in rows] == [
        ("gid://shopify/Collection/1", "shirts", "BEST_SELLING"), ("gid://shopify/Collection/2", "gifts", None)]
    assert rows[0].image.url == "https://img.example/1.png" and rows[1].image is None
