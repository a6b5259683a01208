"""Plans of the sales-order backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyre.operators import catalog as C
from gyre.operators import orders as O
from gyre.operators import sales as S
from gyre.sources import read_table


def _headers(spark: SparkSession, root: str) -> DataFrame:
    return O.current_headers(read_table(spark, root, "shop_orders"),
                             read_table(spark, root, "gift_products"))


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    return C.item_lookup(read_table(spark, root, "erp_items"))


def sales_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Merchandise lines of paid orders resolved to item codes."""
    return S.sales_order_lines(_headers(spark, root), _lookup(spark, root))


def sales_orders(spark: SparkSession, root: str) -> DataFrame:
    """One sales order per paid order with a resolved merchandise line."""
    return S.sales_orders(_headers(spark, root), _lookup(spark, root),
                          read_table(spark, root, "erp_customers"))


def sales_order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Written sales orders against the shop, and which of them can get a payment entry."""
    return S.sales_order_reconciliation(_headers(spark, root), sales_orders(spark, root), read_table(spark, root, "erp_sales_orders"))


def collection_sales(spark: SparkSession, root: str) -> DataFrame:
    """Products and merchandise sales of each storefront collection."""
    products = C.current_products(read_table(spark, root, "shop_products"), read_table(spark, root, "gift_products"), include_archived=True)
    return S.collection_sales(products, _headers(spark, root))


def sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Sales orders count and amount per year and currency."""
    return S.sales_by_year(sales_orders(spark, root))


def backfill_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counters of one backfill run."""
    return S.backfill_stats(S.backfill_outcomes(
        _headers(spark, root), _lookup(spark, root), read_table(spark, root, "erp_customers"),
        read_table(spark, root, "erp_sales_orders")))


def error_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 error patterns of each logged backfill run."""
    return S.error_patterns(read_table(spark, root, "erp_sync_errors"))
