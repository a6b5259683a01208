"""Reports over the ERP snapshot: loaded totals and donation target rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gyre.functions import strip_ws

GIFT_SOURCES = ("Shopify", "Patreon")


def _blank(c: Column) -> Column:
    return c.isNull() | (strip_ws(c.cast("string")) == "")


def state_summary(donations: DataFrame, contacts: DataFrame) -> DataFrame:
    """Nine totals of loaded gifts and contacts."""
    g = donations.agg(
        F.count(F.lit(1)).alias("gifts"),
        F.count_if(F.col("source") == "Shopify").alias("gifts_store"),
        F.count_if(F.col("source") == "Patreon").alias("gifts_membership"),
        F.count_if(F.col("contact") != "").alias("gifts_with_contact"),
        F.count_if(F.col("includes_tip") == 1).alias("gifts_with_tip"))
    cid = F.col("shopify_customer_id")
    has_id = cid.isNotNull() & (F.trim(cid) != "")
    c = contacts.agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(has_id).alias("contacts_with_id"),
        F.count_if(has_id & cid.startswith("gid://")).alias("contacts_store"),
        F.count_if(has_id & cid.startswith("patreon:")).alias("contacts_membership"))
    return _unpivot(g, "metric", "value").unionByName(_unpivot(c, "metric", "value"))


def _extra_copies(df: DataFrame, *keys: str, name: str) -> DataFrame:
    """Rows beyond the first per key, summed: a partial aggregation, so even a
    key held by a large share of the rows is counted map-side, never in one task."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias(name)))


def constraint_report(donations: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per target rule with its violation count (all rules listed)."""
    names = contacts.select(F.col("name").alias("_cname")).distinct()
    d = donations.join(names, F.col("contact") == F.col("_cname"), "left")
    dv = d.agg(
        F.count_if(_blank(F.col("contact"))).alias("required_contact"),
        F.count_if(_blank(F.col("donation_date"))).alias("required_donation_date"),
        F.count_if(F.col("amount").isNull()).alias("required_amount"),
        F.count_if(_blank(F.col("shopify_order_id"))).alias("required_order_id"),
        F.count_if(_blank(F.col("shopify_line_item_id"))).alias("required_line_id"),
        F.count_if(~F.coalesce(F.col("source").isin(*GIFT_SOURCES), F.lit(False))).alias("bad_source"),
        F.count_if(~F.coalesce(F.col("currency").rlike("^[A-Z]{3}$"), F.lit(False))).alias("bad_currency"),
        F.count_if((F.col("contact") != "") & F.col("_cname").isNull())
        .alias("dangling_contact"))
    dup = _extra_copies(donations.where(F.col("shopify_order_id").isNotNull()),
                        "shopify_order_id", "shopify_line_item_id", name="duplicate_gift_key")
    cv = _extra_copies(
        contacts.where(F.col("shopify_customer_id").isNotNull() & (F.col("shopify_customer_id") != "")),
        "shopify_customer_id", name="duplicate_customer_id")
    return (_unpivot(dv, "check", "violations")
            .unionByName(_unpivot(dup, "check", "violations"))
            .unionByName(_unpivot(cv, "check", "violations")))


def _unpivot(one_row: DataFrame, name: str, value: str) -> DataFrame:
    """Turn a one-row frame of counters into (name, value) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("bigint").alias(value))
                      for c in one_row.columns])
    return one_row.select(F.explode(pairs).alias("p")).select(f"p.{name}", f"p.{value}")
