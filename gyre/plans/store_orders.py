"""Plans over landed store orders: versions, gate, gift rows, donors, cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyre.operators import orders as O
from gyre.operators.prices import price_at_order as price_at
from gyre.sources import read_table


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def _headers(spark: SparkSession, root: str) -> DataFrame:
    return O.current_headers(_orders(spark, root), read_table(spark, root, "gift_products"))


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each re-delivered order with its landing history."""
    return O.current_orders(_orders(spark, root))


def order_gate(spark: SparkSession, root: str) -> DataFrame:
    """Keep / skip decision of the gift load for each current order, with the reason."""
    return O.order_gate(_headers(spark, root))


def gift_lines(spark: SparkSession, root: str) -> DataFrame:
    """Allow-listed line items of current orders."""
    return O.gift_lines(_headers(spark, root))


def tip_line(spark: SparkSession, root: str) -> DataFrame:
    """First tip line of each current order that has one."""
    return O.tip_lines(_headers(spark, root))


def gift_fact(spark: SparkSession, root: str) -> DataFrame:
    """Gift rows of kept orders with the tip folded into the first gift line."""
    return O.gift_fact(_headers(spark, root)).select(*O.GIFT_FACT_COLUMNS)


def gift_fact_tip_separate(spark: SparkSession, root: str) -> DataFrame:
    """Gift rows with each order's tip as a gift row of its own."""
    return O.gift_fact(_headers(spark, root), tip_mode="separate").select(
        "shopify_order_id", "shopify_line_item_id", "line_pos", "amount", "currency",
        "amount_presentment", "campaign", "donation_type", "includes_tip")


def gift_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags attached to each gift (product then order tags, skip-list dropped)."""
    return O.gift_tags(_headers(spark, root))


def gift_label(spark: SparkSession, root: str) -> DataFrame:
    """Display label 'order · campaign' of each gift."""
    return O.gift_label(O.gift_fact(_headers(spark, root)))


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines with unit rate and gift flag for the sales-order backfill."""
    return O.order_lines(_headers(spark, root))


def price_at_order(spark: SparkSession, root: str) -> DataFrame:
    """List price valid when each merchandise line was ordered, and the discount given on it."""
    lines = O.order_lines(_headers(spark, root)).where("not is_gift and variant_id <> ''")
    return price_at(lines, read_table(spark, root, "shop_products"))


def donor_fields(spark: SparkSession, root: str) -> DataFrame:
    """Donor columns of each current order."""
    return O.donor_fields(_headers(spark, root))


def donor_key(spark: SparkSession, root: str) -> DataFrame:
    """Stable donor identity key of each current order."""
    return O.donor_key(O.donor_fields(_headers(spark, root)))


def contacts_newest(spark: SparkSession, root: str) -> DataFrame:
    """One contact per store customer from its newest kept order, one per guest order."""
    return O.contacts_newest(_headers(spark, root))


def donor_totals(spark: SparkSession, root: str) -> DataFrame:
    """Gift count, order count, amount and first / last gift date per donor identity."""
    return O.donor_totals(_headers(spark, root))


def guest_contacts_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Guest orders grouped by e-mail under the optional shared-guest rule."""
    return O.guest_contacts_by_email(_headers(spark, root))


def currency_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Folded tips in a different currency from their gift line."""
    return O.currency_mismatch(_headers(spark, root))


def high_water(spark: SparkSession, root: str) -> DataFrame:
    """Cursor value a gift run stores, and how many orders it read."""
    return O.high_water(O.current_orders(_orders(spark, root)))


def incremental_window(spark: SparkSession, root: str,
                       since: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Current orders an incremental run after ``since`` reads (inclusive)."""
    return O.incremental_window(O.current_orders(_orders(spark, root)), since)


def order_dates(spark: SparkSession, root: str) -> DataFrame:
    """UTC date versus first ten characters of each order's processedAt."""
    return O.order_dates(O.current_orders(_orders(spark, root)))


def newest_orders(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most recent current orders (a limited sample run)."""
    return O.newest_orders(O.current_orders(_orders(spark, root)), n)


def order_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed order rows whose fields cannot be typed, with the reason."""
    return O.order_quarantine(_orders(spark, root))
