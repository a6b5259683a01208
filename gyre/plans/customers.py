"""Plans over landed customer snapshots and the ERP customer snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyre.operators import customers as K
from gyre.sources import read_table


def _current(spark: SparkSession, root: str) -> DataFrame:
    return K.current_customers(read_table(spark, root, "shop_customers"))


def customer_name(spark: SparkSession, root: str) -> DataFrame:
    """Display name of each store customer."""
    return K.customer_name(_current(spark, root))


def customer_rows(spark: SparkSession, root: str) -> DataFrame:
    """ERP customer row of each current store customer."""
    return K.customer_rows(_current(spark, root)).select(*K.CUSTOMER_ROW_COLUMNS)


def customers_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Store customers with at least one order."""
    return K.customers_with_orders(read_table(spark, root, "shop_customers"),
                                   read_table(spark, root, "shop_orders"))


def new_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows not yet in the ERP."""
    return K.new_customers(K.customer_rows(_current(spark, root)),
                           read_table(spark, root, "erp_customers")).select(
        "shopify_customer_id", "customer_name", "customer_type", "disabled")


def addresses(spark: SparkSession, root: str) -> DataFrame:
    """Shipping address rows of new customers."""
    new = K.new_customers(K.customer_rows(_current(spark, root)), read_table(spark, root, "erp_customers"))
    return K.addresses(new)


def address_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Shipping addresses of known customers that are new or have changed."""
    return K.address_upsert(K.customer_rows(_current(spark, root)), read_table(spark, root, "erp_customers"),
                            read_table(spark, root, "erp_addresses")).drop("address_title", "email")


def country_fix(spark: SparkSession, root: str) -> DataFrame:
    """Country alias fixes over the raw country values."""
    return K.country_counts(read_table(spark, root, "shop_customers"))


def customer_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counters of one customer load."""
    return K.customer_stats(_current(spark, root), read_table(spark, root, "shop_orders"),
                            read_table(spark, root, "erp_customers"))


def customer_current_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current-customers table merged from all snapshots."""
    return K.customer_current_merge(read_table(spark, root, "shop_customers"))
