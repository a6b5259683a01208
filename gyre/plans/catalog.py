"""Plans over landed products and the ERP item snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyre.operators import catalog as C
from gyre.session import shared
from gyre.sources import read_table


def _current(spark: SparkSession, root: str, include_archived: bool = False) -> DataFrame:
    return C.current_products(read_table(spark, root, "shop_products"),
                              read_table(spark, root, "gift_products"), include_archived)


def _current_shared(spark: SparkSession, root: str) -> DataFrame:
    """Current products for plans that read them in several branches (see :func:`shared`)."""
    return shared(_current(spark, root))


def current_products(spark: SparkSession, root: str, include_archived: bool = False) -> DataFrame:
    """Current version of each product within the catalog scope."""
    return C.current_products_report(_current(spark, root, include_archived))


def item_kind(spark: SparkSession, root: str) -> DataFrame:
    """Template (with variant items) or simple item, per product."""
    return C.item_kind(_current(spark, root))


def item_codes(spark: SparkSession, root: str) -> DataFrame:
    """Item codes of main items and variant items."""
    return C.item_codes(_current(spark, root))


def item_group(spark: SparkSession, root: str) -> DataFrame:
    """Item group of each product and the rule that chose it."""
    return C.item_group(_current(spark, root))


def missing_groups(spark: SparkSession, root: str) -> DataFrame:
    """Item groups the catalog needs that ERP items do not use yet."""
    return C.missing_groups(_current(spark, root), read_table(spark, root, "erp_items"))


def norm_option(spark: SparkSession, root: str) -> DataFrame:
    """Canonical spelling of each distinct option value."""
    return C.norm_option_values(read_table(spark, root, "shop_products"))


def attribute_values(spark: SparkSession, root: str) -> DataFrame:
    """Allowed values of each variant attribute in first-seen order."""
    return C.attribute_values(_current(spark, root))


def unique_abbr(spark: SparkSession, root: str) -> DataFrame:
    """Unique abbreviation of every attribute value."""
    return C.unique_abbr(C.attribute_values(_current(spark, root)))


def attribute_merge(spark: SparkSession, root: str) -> DataFrame:
    """Attribute definitions of the ERP with the catalog's values merged in."""
    return C.attribute_merge(read_table(spark, root, "erp_item_attributes"), C.attribute_values(_current(spark, root)))


def attribute_spelling_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Option spellings missing from their attribute because another case form was kept."""
    return C.attribute_spelling_conflicts(_current_shared(spark, root))


def variant_items(spark: SparkSession, root: str) -> DataFrame:
    """Variant item rows of template products."""
    return C.variant_items(_current(spark, root)).drop("variant_pos", "rate")


def listing_rows(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """Storefront listing row of each product."""
    return C.listing_rows(_current(spark, root), publish)


def product_collections(spark: SparkSession, root: str) -> DataFrame:
    """Product to collection titles, for current products of any status."""
    return C.product_collections(_current(spark, root, include_archived=True))


def variant_weight_price(spark: SparkSession, root: str) -> DataFrame:
    """Typed price, compare price and weight of variants of current products (any status)."""
    return C.variant_weight_price(_current(spark, root, include_archived=True))


def item_upsert(spark: SparkSession, root: str) -> DataFrame:
    """insert / update / link plan of main items."""
    return C.item_upsert(_current(spark, root), read_table(spark, root, "erp_items"))


def degraded_products(spark: SparkSession, root: str) -> DataFrame:
    """Template products whose ERP main item is not a template."""
    return C.degraded_products(_current_shared(spark, root), read_table(spark, root, "erp_items"))


def variant_upsert(spark: SparkSession, root: str) -> DataFrame:
    """insert / update / reject plan of variant items."""
    return C.variant_upsert(_current_shared(spark, root), read_table(spark, root, "erp_items")).drop(
        *C.VARIANT_SOURCE)


def price_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Selling price plan in the standard price list."""
    return C.price_upsert(_current_shared(spark, root), read_table(spark, root, "erp_items"),
                          read_table(spark, root, "erp_item_prices"))


def listing_upsert(spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    """Storefront listing plan; empty when publishing is off."""
    return C.listing_upsert(_current_shared(spark, root), read_table(spark, root, "erp_items"), publish)


def catalog_apply(spark: SparkSession, root: str) -> DataFrame:
    """Item table of the ERP after a catalog run, with prices and listings."""
    return C.catalog_apply(_current_shared(spark, root), read_table(spark, root, "erp_items"),
                           read_table(spark, root, "erp_item_prices")).drop("website_item", "standard_rate", "modified", "rate")


def item_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Store variant / product id to ERP item code."""
    return C.item_lookup(read_table(spark, root, "erp_items"))


def duplicate_sku_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Variants rejected because their item code repeats an earlier one."""
    return C.duplicate_sku_rejects(_current(spark, root))


def catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counters of one catalog run by entity and action."""
    return C.catalog_stats(_current_shared(spark, root), read_table(spark, root, "erp_items"),
                           read_table(spark, root, "erp_item_prices"))
