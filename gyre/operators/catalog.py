"""Catalog: products to items, variant items, attributes, prices and listings.

The catalog is small next to the order history, but the same rules hold: one
map-side-combined aggregation on the product id picks current versions (over
the catalog's own columns only), variants and options are exploded once, and
every ERP match is an equi-join (never a per-row lookup), so plans for items,
variants, prices and listings are each a few joins over one product frame,
which a writing run materialises once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gyre.functions import gid_digits, lenient_decimal, norm_option, slug, strip_ws
from gyre.functions.numbers import MONEY
from gyre.operators.allow_list import gift_gids
from gyre.operators.ranking import ranked
from gyre.operators.versions import current_version
from gyre.session import shared

# Option name of the placeholder option of simple products.
TEMPLATE_OPTION_NAME = "Title"
# Variant title of a simple product's only variant.
DEFAULT_VARIANT_TITLE = "Default Title"
# Product type -> item group (exact, case-sensitive keys).
GROUP_MAP = {
    "Merch": "Merch",
    "Apparel": "Merch",
    "T-Shirt": "Merch",
    "Devices": "Devices",
    "Services": "Services",
    "Education": "Education",
    "Gift Cards": "Gift Cards",
}
DEFAULT_GROUP = "Products"
GIFT_GROUP = "Donation"
PRICE_LIST = "Standard Selling"
PRICE_CURRENCY = "CAD"


# Product columns the catalog plans read.
CATALOG_COLUMNS = ["id", "title", "handle", "status", "productType", "options", "variants", "images",
                   "collections", "landed_at"]


# Longest abbreviation an attribute value may have.
ABBR_MAX = 140


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


# --------------------------------------------------------------------------
# current products and their derived columns
# --------------------------------------------------------------------------

def current_products(products: DataFrame, gift_products: DataFrame,
                     include_archived: bool = False) -> DataFrame:
    """Current version of each product (latest landed_at, ties: smaller status), typed.

    Keeps nested arrays for later explodes and adds: is_gift, is_recurring,
    n_variants, n_versions, is_template, real_options, item_code, item_group.
    """
    # Only the columns the catalog reads take part in the version choice, so the
    # scan never reads long descriptions and copies that differ elsewhere tie.
    used = products.select(*CATALOG_COLUMNS)
    cur = current_version(used, "id", ["status"], {"n_versions": F.count(F.lit(1))})
    if not include_archived:
        cur = cur.where(F.col("status") == "ACTIVE")
    gids = gift_gids(gift_products)
    cur = cur.join(gids, cur.id == gids.gid, "left")
    variants = F.filter(
        F.transform(F.coalesce(F.col("variants.edges"), F.array()),
                    lambda e, i: F.struct(i.cast("bigint").alias("pos"), e["node"].alias("node"))),
        lambda v: v["node"].isNotNull())
    option_names = F.transform(F.coalesce(F.col("options"), F.array()),
                               lambda o: F.coalesce(o["name"], F.lit("")))
    real = F.filter(option_names, lambda n: n != TEMPLATE_OPTION_NAME)
    typed = cur.select(
        F.col("id").alias("product_id"), "title", "handle", "status",
        F.col("productType").alias("product_type"),
        F.col("gid").isNotNull().alias("is_gift"),
        F.coalesce(F.col("recurring"), F.lit(False)).alias("is_recurring"),
        variants.alias("variants"),
        F.size(variants).cast("bigint").alias("n_variants"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
        real.alias("real_options"),
        F.filter(F.coalesce(F.col("images.edges"), F.array()),
                 lambda e: e["node"].isNotNull()).alias("images"),
        F.coalesce(F.col("collections.edges"), F.array()).alias("collections"),
    )
    is_template = (F.col("n_variants") > 1) & (F.size("real_options") > 0)
    ptype = strip_ws(F.coalesce(F.col("product_type"), F.lit("")))
    mapped = F.create_map(*[F.lit(x) for kv in GROUP_MAP.items() for x in kv])
    group_rule = (F.when(F.col("is_gift"), F.struct(F.lit(GIFT_GROUP).alias("g"), F.lit("gift").alias("r")))
                  .when(F.try_element_at(mapped, ptype).isNotNull(),
                        F.struct(F.try_element_at(mapped, ptype).alias("g"), F.lit("mapped").alias("r")))
                  .when(ptype != "", F.struct(ptype.alias("g"), F.lit("type").alias("r")))
                  .otherwise(F.struct(F.lit(DEFAULT_GROUP).alias("g"), F.lit("default").alias("r"))))
    code_src = F.coalesce(_nonempty(F.col("handle")), _nonempty(gid_digits(F.col("product_id"))),
                          F.col("title"))
    return (typed
            .withColumn("is_template", is_template)
            .withColumn("item_code", slug(code_src))
            .withColumn("_g", group_rule)
            .withColumn("item_group", F.col("_g.g"))
            .withColumn("group_rule", F.col("_g.r"))
            .drop("_g"))


def current_products_report(cur: DataFrame) -> DataFrame:
    return cur.select("product_id", "title", "handle", "status", "is_gift", "is_recurring",
                      "n_variants", "n_versions")


def item_kind(cur: DataFrame) -> DataFrame:
    return cur.select("product_id", "is_template",
                      F.when(F.col("is_template"), F.lit("template")).otherwise(F.lit("simple"))
                      .alias("kind"), "real_options")


def item_group(cur: DataFrame) -> DataFrame:
    return cur.select("product_id", "item_group", F.col("group_rule").alias("rule"))


def missing_groups(cur: DataFrame, erp_items: DataFrame) -> DataFrame:
    """Groups the catalog needs (fixed list and product groups) not yet used by ERP items."""
    spark = cur.sparkSession
    fixed = list(dict.fromkeys([*GROUP_MAP.values(), DEFAULT_GROUP, GIFT_GROUP]))
    config = spark.createDataFrame([(g,) for g in fixed], "item_group string") \
        .withColumn("from_config", F.lit(True))
    needed = (cur.select("item_group", F.lit(False).alias("from_config"))
              .unionByName(config)
              .groupBy("item_group").agg(F.max("from_config").alias("from_config")))
    existing = erp_items.select("item_group").where(F.col("item_group").isNotNull()).distinct()
    return needed.join(existing, "item_group", "left_anti")


# --------------------------------------------------------------------------
# variants
# --------------------------------------------------------------------------

def _variant_code(product_code: Column, node: Column) -> Column:
    sku = strip_ws(F.coalesce(node["sku"], F.lit("")))
    return F.concat(product_code, F.lit("-"),
                    F.when(sku != "", slug(sku)).otherwise(gid_digits(node["id"])))


def exploded_variants(cur: DataFrame) -> DataFrame:
    """One row per non-null variant node, with its product's columns."""
    return cur.select("*", F.explode("variants").alias("v")).select(
        "*", F.col("v.pos").alias("variant_pos"), F.col("v.node.id").alias("variant_id"))


def item_codes(cur: DataFrame) -> DataFrame:
    main = cur.select("product_id", F.lit(None).cast("string").alias("variant_id"), "item_code")
    var = (exploded_variants(cur.where(F.col("is_template")))
           .select("product_id", "variant_id",
                   _variant_code(F.col("item_code"), F.col("v.node")).alias("item_code")))
    return main.unionByName(var)


def variant_items(cur: DataFrame) -> DataFrame:
    """Variant item rows of template products."""
    v = exploded_variants(cur.where(F.col("is_template")))
    node = F.col("v.node")
    vt = node["title"]
    name = (F.when(vt.isNull() | (vt == "") | (vt == DEFAULT_VARIANT_TITLE), F.col("title"))
            .otherwise(F.concat(F.col("title"), F.lit(" - "), vt)))
    attrs = F.transform(
        F.filter(F.coalesce(node["selectedOptions"], F.array()),
                 lambda o: F.coalesce(o["name"], F.lit("")) != TEMPLATE_OPTION_NAME),
        lambda o: F.concat(F.coalesce(o["name"], F.lit("")), F.lit("="), norm_option(o["value"])))
    return v.select(
        "variant_id", "product_id",
        _variant_code(F.col("item_code"), node).alias("item_code"),
        F.col("item_code").alias("variant_of"),
        name.alias("item_name"),
        attrs.alias("attributes"),
        "item_group",
        (F.col("status") == "ARCHIVED").alias("disabled"),
        strip_ws(F.coalesce(node["sku"], F.lit(""))).alias("sku"),
        strip_ws(F.coalesce(node["barcode"], F.lit(""))).alias("barcode"),
        "variant_pos", lenient_decimal(node["price"]).alias("rate"),
    )


def _first_per_code(rows: DataFrame) -> DataFrame:
    """Earliest variant (by product id, position) of each item code: one aggregation
    on the code, combined map-side, so a code shared by very many variants is
    never sorted in one task."""
    order = F.struct("product_id", "variant_pos")
    return rows.groupBy(F.col("item_code").alias("_code")).agg(
        F.min(order).alias("_first"), F.min_by("variant_id", order).alias("first_variant_id"))


def duplicate_sku_rejects(cur: DataFrame) -> DataFrame:
    """Variants whose item code repeats an earlier variant's code (by product id, position)."""
    vi = variant_items(cur)
    return (vi.join(_first_per_code(vi), F.col("item_code") == F.col("_code"))
            .where(F.struct("product_id", "variant_pos") != F.col("_first"))
            .select("variant_id", "item_code", "first_variant_id",
                    F.lit("duplicate item code").alias("reason")))


def variant_weight_price(cur: DataFrame) -> DataFrame:
    v = exploded_variants(cur)
    node = F.col("v.node")
    weight = node["inventoryItem"]["measurement"]["weight"]["value"]
    return v.select(
        "variant_id", "product_id",
        lenient_decimal(node["price"]).alias("price"),
        F.when(node["compareAtPrice"] != "", lenient_decimal(node["compareAtPrice"])).alias("compare_at"),
        weight.cast(MONEY).alias("weight"),
        F.coalesce(node["availableForSale"], F.lit(True)).alias("available"))


def product_collections(cur: DataFrame) -> DataFrame:
    c = F.posexplode(F.col("collections")).alias("pos", "c")
    return (cur.select("product_id", c)
            .where(F.col("c.node").isNotNull())
            .select("product_id", F.col("pos").cast("bigint").alias("pos"),
                    F.coalesce(F.col("c.node.title"), F.lit("")).alias("title")))


# --------------------------------------------------------------------------
# option values and attributes
# --------------------------------------------------------------------------

def norm_option_values(products: DataFrame) -> DataFrame:
    """Distinct raw option values over all variant nodes of all landed rows."""
    vals = (products
            .select(F.explode(F.coalesce(F.col("variants.edges"), F.array())).alias("e"))
            .select(F.explode(F.coalesce(F.col("e.node.selectedOptions"), F.array())).alias("o"))
            .select(F.col("o.value").alias("value"))
            .distinct())
    return vals.select("value", norm_option(F.col("value")).alias("normalized"))


def option_uses(cur: DataFrame) -> DataFrame:
    """(attribute, normalized value) per variant option of template products, with ordinal."""
    v = exploded_variants(cur.where(F.col("is_template")))
    opts = v.select("product_id", "title", "variant_id", "variant_pos", "real_options",
                    F.posexplode(F.coalesce(F.col("v.node.selectedOptions"), F.array()))
                    .alias("opt_pos", "o"))
    name = F.coalesce(F.col("o.name"), F.lit(""))
    return (opts.where(F.array_contains(F.col("real_options"), name))
            .select(name.alias("attribute"), norm_option(F.col("o.value")).alias("value"),
                    "variant_id",
                    F.struct("title", "product_id", "variant_pos",
                             F.col("opt_pos").cast("bigint").alias("opt_pos")).alias("ord"))
            .where(F.col("value") != ""))


def attribute_values(cur: DataFrame) -> DataFrame:
    """Allowed values per attribute, first-seen order, case-insensitively distinct.

    Aggregates to distinct (attribute, lower(value)) before ranking, so heavy
    attributes such as Size contribute one row per distinct value.
    """
    uses = option_uses(cur)
    first = (uses.groupBy("attribute", F.lower("value").alias("_k"))
             .agg(F.min_by("value", "ord").alias("value"), F.min("ord").alias("ord")))
    return ranked(shared(first), "attribute", "ord", "rank").select("attribute", "value", "rank")


def attribute_spelling_conflicts(cur: DataFrame) -> DataFrame:
    uses = option_uses(cur)
    defs = attribute_values(cur).select("attribute", F.col("value").alias("kept"),
                                        F.lower("value").alias("_k"))
    missing = (uses.groupBy("attribute", "value")
               .agg(F.countDistinct("variant_id").alias("n_variants"))
               .withColumn("_k", F.lower("value")))
    return (missing.join(defs, ["attribute", "_k"])
            .where(F.col("value") != F.col("kept"))
            .select("attribute", "value", "kept", "n_variants"))


def _assign_abbr(values: DataFrame) -> DataFrame:
    """Add ``abbr`` to (attribute, rank, value, own), unique within the attribute.

    Every value asks for its own abbreviation if it has one, then for its first
    140 characters, then for these with 1, 2, ... at the end. Of the values
    that ask for one abbreviation, that with the smallest rank holds it and the
    others ask again, until nobody has to. Values that lose the same request
    can't all get the next number, so the second of them skips one, and so on.
    """
    base = F.coalesce(_nonempty(F.substring("value", 1, ABBR_MAX)), F.lit("v"))
    number = F.col("_ask").cast("string")
    numbered = F.concat(F.expr(f"substring(_base, 1, {ABBR_MAX} - length(string(_ask)))"), number)
    asked = F.when(F.col("_ask") < 0, F.col("own")).when(F.col("_ask") == 0, F.col("_base")).otherwise(numbered)
    rows = values.withColumn("_base", base).withColumn("_ask", F.when(F.col("own") != "", -1).otherwise(0))
    holder = F.min("rank").over(Window.partitionBy("attribute", "abbr"))
    turn = F.row_number().over(Window.partitionBy("attribute", "_base", "_ask", "_lost").orderBy("rank"))
    while True:
        rows = shared(rows.withColumn("abbr", asked).withColumn("_lost", F.col("rank") > holder))
        if rows.where("_lost").isEmpty():
            return rows.drop("_base", "_ask", "_lost")
        again = F.when(F.col("_ask") < 0, 0).otherwise(F.col("_ask") + turn)
        rows = rows.withColumn("_ask", F.when(F.col("_lost"), again).otherwise(F.col("_ask")))


def unique_abbr(values: DataFrame) -> DataFrame:
    """Abbreviation per (attribute, value), unique within the attribute; smaller ranks choose first."""
    return _assign_abbr(values.withColumn("own", F.lit(None).cast("string"))).select("attribute", "value", "abbr")


def attribute_merge(existing: DataFrame, new_values: DataFrame) -> DataFrame:
    """Merge catalog values into existing attribute definitions.

    ``existing``: (attribute, value, abbr, position, name) as stored;
    ``new_values``: (attribute, value, rank) from :func:`attribute_values`.
    Of values equal ignoring case the first stays, existing ones before new
    ones. Existing values keep their abbreviation unless it is empty or taken
    by a value before them. Attributes the catalog doesn't use give no row.
    """
    used = new_values.select("attribute").distinct()
    old = existing.join(used, "attribute", "left_semi").where(F.col("value") != "").select(
        "attribute", "value", F.col("abbr").alias("own"), F.struct(F.lit(0).alias("new"), F.col("position").alias("at"), "name").alias("ord"))
    new = new_values.select("attribute", "value", F.lit(None).cast("string").alias("own"),
                            F.struct(F.lit(1).alias("new"), F.col("rank").alias("at"), F.lit("").alias("name")).alias("ord"))
    first = old.unionByName(new).groupBy("attribute", F.lower("value").alias("_k")).agg(
        F.min_by(F.struct("value", "own"), "ord").alias("v"), F.min("ord").alias("ord"))
    merged = ranked(shared(first), "attribute", "ord", "rank").select("attribute", "v.value", "v.own", "rank", F.when(F.col("ord.new") == 0, "existing").otherwise("new").alias("origin"))
    return _assign_abbr(merged).select("attribute", "value", "abbr", "rank", "origin")


# --------------------------------------------------------------------------
# listings
# --------------------------------------------------------------------------

def listing_rows(cur: DataFrame, publish: bool = True) -> DataFrame:
    first_img = F.try_element_at(F.col("images"), F.lit(1))["node"]
    alt = _nonempty(strip_ws(first_img["altText"]))
    return cur.select(
        "product_id", "item_code",
        slug(F.coalesce(_nonempty(F.col("handle")), F.col("item_code"))).alias("route"),
        F.coalesce(first_img["url"], F.lit("")).alias("image"),
        F.coalesce(alt, F.col("title")).alias("image_alt"),
        (F.lit(publish) & (F.col("status") != "ARCHIVED")).alias("published"),
        "item_group")


# --------------------------------------------------------------------------
# upsert plans against the ERP item snapshot
# --------------------------------------------------------------------------

def _smallest(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    return df.groupBy(key).agg(F.min(value).alias(alias))


def item_upsert(cur: DataFrame, erp_items: DataFrame) -> DataFrame:
    """insert / update / link plan for each product's main item."""
    by_product = _smallest(
        erp_items.where(F.col("shopify_product_id").isNotNull()
                        & F.coalesce(F.col("shopify_variant_id"), F.lit("")).eqNullSafe(F.lit(""))),
        "shopify_product_id", "item_code", "_existing_code")
    codes = erp_items.select(F.col("item_code").alias("_code_hit")).distinct()
    j = (cur.join(by_product, cur.product_id == by_product.shopify_product_id, "left")
         .join(codes, F.col("item_code") == F.col("_code_hit"), "left"))
    action = (F.when(F.col("_existing_code").isNotNull(), F.lit("update"))
              .when(F.col("_code_hit").isNotNull(), F.lit("link"))
              .otherwise(F.lit("insert")))
    is_new = F.col("action") == "insert"
    refresh = F.col("action") != "link"

    def only(cond: Column, c: Column) -> Column:
        return F.when(cond, c)

    return (j.withColumn("action", action)
            .select("product_id", "action",
                    F.when(F.col("action") == "update", F.col("_existing_code"))
                    .otherwise(F.col("item_code")).alias("item_code"),
                    only(refresh, F.col("title")).alias("item_name"),
                    only(refresh, F.col("status") == "ARCHIVED").alias("disabled"),
                    only(refresh, F.col("is_gift")).alias("is_gift"),
                    only(refresh, F.col("is_recurring")).alias("is_recurring"),
                    only(is_new, F.col("item_group")).alias("item_group"),
                    only(is_new, F.col("is_template")).alias("has_variants")))


def degraded_products(cur: DataFrame, erp_items: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Template products whose existing main item is not a template."""
    items = items if items is not None else item_upsert(cur, erp_items)
    non_template = (erp_items.where(F.col("has_variants") == 0)
                    .select(F.col("item_code").alias("_ic")).distinct())
    first_variant = F.try_element_at(F.col("variants"), F.lit(1))["node"]
    t = cur.where(F.col("is_template")).select(
        "product_id", first_variant["id"].alias("price_variant_id"),
        lenient_decimal(first_variant["price"]).alias("price"))
    planned = items.where(F.col("action").isin("update", "link")).select("product_id", "item_code")
    return (t.join(planned, "product_id")
            .join(non_template, F.col("item_code") == F.col("_ic"), "left_semi")
            .select("product_id", "item_code", "price_variant_id", "price"))


# Where a planned variant item comes from, its price and group: beside the plan's own columns.
VARIANT_SOURCE = ["product_id", "variant_pos", "rate", "item_group"]


def variant_upsert(cur: DataFrame, erp_items: DataFrame, degraded: DataFrame | None = None) -> DataFrame:
    """insert / update / reject plan for variant items, matched on variant id."""
    degraded = degraded if degraded is not None else degraded_products(cur, erp_items)
    vi = variant_items(cur).join(degraded.select("product_id"), "product_id", "left_anti")
    by_variant = _smallest(
        erp_items.where(F.col("shopify_variant_id").isNotNull() & (F.col("shopify_variant_id") != "")),
        "shopify_variant_id", "item_code", "_existing_code")
    j = vi.join(by_variant, vi.variant_id == by_variant.shopify_variant_id, "left")
    # Of variants sharing an item code only the earliest can be inserted, and not under a code that another keeps.
    kept = j.where(F.col("_existing_code").isNotNull()).select(F.col("_existing_code").alias("_kept")).distinct()
    j = j.join(_first_per_code(vi).select("_code", "_first"), F.col("item_code") == F.col("_code"), "left").join(
        kept, F.col("item_code") == F.col("_kept"), "left")
    first_new = (F.struct("product_id", "variant_pos") == F.col("_first")) & F.col("_kept").isNull()
    action = (F.when(F.col("_existing_code").isNotNull(), F.lit("update"))
              .when(first_new, F.lit("insert"))
              .otherwise(F.lit("reject")))
    return (j.withColumn("action", action)
            .select("variant_id", "action",
                    F.coalesce(F.col("_existing_code"), F.col("item_code")).alias("item_code"),
                    F.when(F.col("action") != "update", F.col("variant_of")).alias("variant_of"),
                    "item_name", "disabled", *VARIANT_SOURCE))


def _turn() -> Column:
    """Of several planned rows for one code that with the smallest turn acts: updates before links before
    inserts, main items before variants, then by product and position."""
    return F.struct(F.array_position(F.array(F.lit("update"), F.lit("link"), F.lit("insert")), F.col("action")).alias("a"),
                    (F.col("variant_pos") >= 0).alias("v"), F.col("product_id").alias("p"), F.col("variant_pos").alias("n"))


def main_rates(cur: DataFrame, degraded: DataFrame) -> DataFrame:
    """Price of the main item of simple and degraded products: that of the first variant."""
    first_variant = F.try_element_at(F.col("variants"), F.lit(1))["node"]
    simple = cur.where(~F.col("is_template") & (F.col("n_variants") > 0)).select(
        "product_id", lenient_decimal(first_variant["price"]).alias("rate"))
    return simple.unionByName(degraded.select("product_id", F.col("price").alias("rate")))


def price_upsert(cur: DataFrame, erp_items: DataFrame, erp_item_prices: DataFrame,
                 items: DataFrame | None = None, degraded: DataFrame | None = None,
                 variants: DataFrame | None = None) -> DataFrame:
    """Selling price per priced item in the standard list: insert or update; an item has one, that of the row that acts."""
    items = items if items is not None else item_upsert(cur, erp_items)
    degraded = degraded if degraded is not None else degraded_products(cur, erp_items, items)
    variants = variants if variants is not None else variant_upsert(cur, erp_items, degraded)
    columns = ["item_code", "action", "product_id", "variant_pos", "rate"]
    main = main_rates(cur, degraded).join(items.select("product_id", "item_code", "action"), "product_id").withColumn("variant_pos", F.lit(-1).cast("bigint"))
    priced = main.select(*columns).unionByName(variants.where(F.col("action") != "reject").select(*columns))
    priced = priced.groupBy("item_code").agg(F.min_by("rate", _turn()).alias("rate"))
    existing = (erp_item_prices.where(F.col("price_list") == PRICE_LIST)
                .groupBy("item_code")
                .agg(F.min_by(F.struct("price_list_rate", "currency"), "name").alias("_e")))
    j = priced.join(existing, "item_code", "left")
    found = F.col("_e").isNotNull()
    changed = ((F.col("_e.price_list_rate").cast(MONEY) != F.col("rate"))
               | ~F.col("_e.currency").eqNullSafe(F.lit(PRICE_CURRENCY)))
    return j.select("item_code", F.lit(PRICE_LIST).alias("price_list"),
                    F.when(found, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
                    F.col("rate").alias("price_list_rate"),
                    F.lit(PRICE_CURRENCY).alias("currency"),
                    F.when(found, changed).alias("changed"))


def listing_upsert(cur: DataFrame, erp_items: DataFrame, publish: bool = True,
                   items: DataFrame | None = None) -> DataFrame:
    """insert / update plan for storefront listings; empty when publishing is off."""
    items = items if items is not None else item_upsert(cur, erp_items)
    listed = (erp_items.where(F.col("website_item").isNotNull())
              .select(F.col("item_code").alias("_ic")).distinct())
    rows = listing_rows(cur, publish).drop("item_code").join(
        items.select("product_id", "item_code"), "product_id")
    j = rows.join(listed, rows.item_code == listed._ic, "left")
    out = j.select("product_id", "item_code",
                   F.when(F.col("_ic").isNotNull(), F.lit("update")).otherwise(F.lit("insert"))
                   .alias("action"),
                   "route", "image", "image_alt", "published")
    return out if publish else out.limit(0)


def catalog_apply(cur: DataFrame, erp_items: DataFrame, erp_item_prices: DataFrame, publish: bool = True) -> DataFrame:
    """The item table after a catalog run: every ERP item, refreshed or linked, and the new ones.

    Of several planned rows for one code only the first acts (see
    :func:`_turn`). Codes in the ERP are never inserted again. ``rate`` is the price
    that the run sets, ``price`` the one that holds afterwards.
    """
    items = item_upsert(cur, erp_items)
    degraded = degraded_products(cur, erp_items, items)
    none = F.lit(None).cast("string")
    main = items.join(main_rates(cur, degraded), "product_id", "left").select(
        "item_code", "action", "item_name", "disabled", "product_id", none.alias("variant_id"), none.alias("variant_of"),
        "has_variants", "item_group", "rate", F.lit(-1).cast("bigint").alias("variant_pos"))
    variants = variant_upsert(cur, erp_items, degraded).where(F.col("action") != "reject").withColumn("has_variants", F.lit(False))
    planned = main.unionByName(variants.select(*main.columns))
    acts = planned.groupBy(F.col("item_code").alias("_code")).agg(
        F.min_by(F.struct(*main.columns[1:]), _turn()).alias("plan"), F.min("variant_pos").alias("_pos"))
    prices = (erp_item_prices.where(F.col("price_list") == PRICE_LIST).groupBy(F.col("item_code").alias("_priced"))
              .agg(F.min_by("price_list_rate", "name").alias("_rate")))
    both = (erp_items.withColumn("_old", F.lit(True)).join(acts, F.col("item_code") == F.col("_code"), "full")
            .withColumn("item_code", F.coalesce("item_code", "_code")).join(prices, F.col("item_code") == F.col("_priced"), "left"))
    change = (F.when(F.col("_old").isNull(), "insert").when(F.col("plan.action").isin("update", "link"), F.col("plan.action"))
              .otherwise("none"))
    both = both.withColumn("change", change)

    def taken(new: str, old: Column, *changes: str) -> Column:
        return F.when(F.col("change").isin("insert", *changes), F.col(f"plan.{new}")).otherwise(old)

    return both.select(
        "item_code", "change",
        taken("item_name", F.col("item_name"), "update").alias("item_name"),
        taken("disabled", F.col("disabled") != 0, "update").alias("disabled"),
        taken("product_id", F.col("shopify_product_id"), "link").alias("shopify_product_id"),
        taken("variant_id", F.col("shopify_variant_id")).alias("shopify_variant_id"),
        taken("variant_of", F.col("variant_of")).alias("variant_of"),
        taken("has_variants", F.col("has_variants") != 0).alias("has_variants"),
        taken("item_group", F.col("item_group")).alias("item_group"),
        F.coalesce(taken("rate", F.lit(None), "update", "link").cast("double"), F.col("_rate")).alias("price"),
        (F.col("website_item").isNotNull() | (F.lit(publish) & F.coalesce(F.col("_pos") < 0, F.lit(False)))).alias("listed"),
        "website_item", "standard_rate", "modified", taken("rate", F.lit(None), "update", "link").alias("rate"))


def _new_name(prefix: str, *parts: str) -> Column:
    """The same name for the same thing whenever it is written."""
    return F.concat(F.lit(prefix), F.upper(F.substring(F.sha2(F.concat_ws("\u0000", *parts), 256), 1, 16)))


def items_after(applied: DataFrame) -> DataFrame:
    """Rows of the ERP's item table, from :func:`catalog_apply`."""
    new = F.col("change") == "insert"
    return applied.select(
        "item_code", "item_name", "shopify_product_id", "shopify_variant_id", "variant_of",
        F.col("has_variants").cast("int").alias("has_variants"), "item_group", F.col("disabled").cast("int").alias("disabled"),
        F.coalesce("website_item", F.when(F.col("listed"), F.concat(F.lit("WEB-"), F.col("item_code")))).alias("website_item"),
        F.when(new, F.col("rate").cast("double")).otherwise(F.col("standard_rate")).alias("standard_rate"),
        F.when(F.col("change") != "none", F.current_timestamp()).otherwise(F.col("modified")).alias("modified"))


def prices_after(applied: DataFrame, erp_item_prices: DataFrame) -> DataFrame:
    """Rows of the ERP's price table: one price per item is set in the standard list, the others stay."""
    first = erp_item_prices.where(F.col("price_list") == PRICE_LIST).groupBy("item_code").agg(F.min("name").alias("name"))
    planned = applied.where(F.col("rate").isNotNull()).select("item_code", "rate").join(first, "item_code", "left").select(
        F.coalesce("name", _new_name("PRICE-", "item_code")).alias("name"), "item_code", F.lit(PRICE_LIST).alias("price_list"),
        F.col("rate").cast("double").alias("price_list_rate"), F.lit(PRICE_CURRENCY).alias("currency"))
    return erp_item_prices.join(planned, "name", "left_anti").unionByName(planned)


def listings_after(planned: DataFrame, earlier: DataFrame) -> DataFrame:
    """Rows of the storefront's listing table: those of a plan, and earlier ones of other items.

    Of several products with one item code the first is listed.
    """
    columns = [c for c in earlier.columns if c != "item_code"]
    new = planned.groupBy("item_code").agg(F.min_by(F.struct(*columns), "product_id").alias("row")).select("item_code", "row.*")
    return earlier.join(new, "item_code", "left_anti").unionByName(new)


def attributes_after(merged: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of the ERP's attribute table: merged definitions, and attributes that the catalog doesn't use."""
    unused = existing.join(merged.select("attribute").distinct(), "attribute", "left_anti")
    return unused.unionByName(merged.select(
        _new_name("ATTR-", "attribute", "value").alias("name"), "attribute", "value", "abbr", F.col("rank").alias("position")))


def item_lookup(erp_items: DataFrame) -> DataFrame:
    """(kind, source id) -> smallest item code, for resolving order lines."""
    base = erp_items.where(F.col("shopify_product_id").isNotNull() & (F.col("shopify_product_id") != ""))
    has_variant = F.col("shopify_variant_id").isNotNull() & (F.col("shopify_variant_id") != "")
    variant = base.where(has_variant).select(F.lit("variant").alias("kind"),
                                             F.col("shopify_variant_id").alias("source_id"), "item_code")
    product = base.where(~has_variant & (F.col("has_variants") == 0)).select(
        F.lit("product").alias("kind"), F.col("shopify_product_id").alias("source_id"), "item_code")
    return (variant.unionByName(product)
            .groupBy("kind", "source_id").agg(F.min("item_code").alias("item_code")))


def catalog_stats(cur: DataFrame, erp_items: DataFrame, erp_item_prices: DataFrame) -> DataFrame:
    items = item_upsert(cur, erp_items)
    degraded = degraded_products(cur, erp_items, items)
    variants = variant_upsert(cur, erp_items, degraded)
    prices = price_upsert(cur, erp_items, erp_item_prices, items, degraded, variants)
    listings = listing_upsert(cur, erp_items, True, items)
    parts = [
        items.select(F.lit("item").alias("entity"), "action"),
        variants.select(F.lit("variant").alias("entity"), "action"),
        prices.select(F.lit("price").alias("entity"), "action"),
        listings.select(F.lit("listing").alias("entity"), "action"),
        degraded.select(F.lit("product").alias("entity"), F.lit("degraded").alias("action")),
        cur.select(F.lit("product").alias("entity"), F.lit("seen").alias("action")),
    ]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.groupBy("entity", "action").agg(F.count(F.lit(1)).alias("n"))
