"""Catalog rules: option spelling, codes, attribute values and abbreviations."""

from __future__ import annotations

from pyspark.sql import functions as F

from gyre.functions import norm_option, slug
from gyre.operators import catalog as C
from tests.fixtures import frame, gift_products


def _product(pid, title, options, variants, handle=None, status="ACTIVE", ptype="Apparel",
             landed="2024-01-01 00:00:00"):
    return {"id": pid, "title": title, "handle": handle, "descriptionHtml": "", "vendor": None,
            "productType": ptype, "tags": [], "status": status,
            "options": [{"name": n} for n in options],
            "variants": {"edges": [{"node": v} for v in variants]},
            "images": {"edges": [{"node": {"url": "https://img.example/x.png", "altText": " ",
                                           "width": 1, "height": 1}}]},
            "collections": {"edges": [{"node": {"title": "Summer", "handle": "summer"}}, {"node": None}]},
            "sellingPlanGroupCount": 0, "landed_at": landed}


def _variant(vid, sku, title, opts, price="10.00"):
    return {"id": vid, "sku": sku, "title": title, "price": price, "compareAtPrice": "",
            "barcode": None, "availableForSale": None,
            "inventoryItem": {"measurement": {"weight": None}},
            "selectedOptions": [{"name": n, "value": v} for n, v in opts]}


def test_norm_option_keeps_capitals_and_titles_the_rest(spark):
    want = {"T-shirt grey": "T-Shirt Grey", "olive GREEN": "Olive Green", "x-large": "X-Large", "RED": "RED", "red": "Red",
            "42": "42", "it's": "It'S", "\u00c9CRU": "\u00c9CRU", "caf\u00e9 au lait": "Caf\u00e9 Au Lait", "2xl": "2Xl",
            " padded ": "Padded", "mIxEd-CaSe_value": "Mixed-Case_Value"}
    df = spark.createDataFrame([(v,) for v in want], "v string")
    assert dict(df.select("v", norm_option(F.col("v")).alias("n")).collect()) == want


def test_slug_rules(spark):
    df = spark.createDataFrame([("  Blue Tee!! ",), ("Édition spéciale",), ("",), (None,), ("---",)], "v string")
    got = [r.s for r in df.select(slug(F.col("v")).alias("s")).collect()]
    assert got == ["blue-tee", "dition-sp-ciale", "item", "item", "item"]


def _catalog(spark):
    docs = [
        _product("gid://shopify/Product/10", "Tee", ["Size", "Color"], [
            _variant("gid://shopify/ProductVariant/1", "TEE-S", "S / red", [("Size", "S"), ("Color", "red")]),
            _variant("gid://shopify/ProductVariant/2", " ", "M / RED", [("Size", "M"), ("Color", "RED")]),
            _variant("gid://shopify/ProductVariant/3", "TEE-S", "L / Blue", [("Size", "L"), ("Color", "blue")]),
        ], handle="tee"),
        _product("gid://shopify/Product/11", "Card", ["Title"], [
            _variant("gid://shopify/ProductVariant/4", None, "Default Title", [("Title", "Default Title")]),
        ], handle=""),
        _product("gid://shopify/Product/900", "Gift", ["Title"], [
            _variant("gid://shopify/ProductVariant/5", None, "Default Title", [("Title", "Default Title")]),
        ], handle="gift", ptype=None),
    ]
    return C.current_products(frame(spark, "shop_products", docs), gift_products(spark))


def test_codes_kinds_groups(spark):
    cur = _catalog(spark)
    kinds = {r.product_id: r.kind for r in C.item_kind(cur).collect()}
    assert kinds == {"gid://shopify/Product/10": "template", "gid://shopify/Product/11": "simple",
                     "gid://shopify/Product/900": "simple"}
    codes = {(r.product_id, r.variant_id): r.item_code for r in C.item_codes(cur).collect()}
    assert codes[("gid://shopify/Product/10", None)] == "tee"
    assert codes[("gid://shopify/Product/11", None)] == "11"
    assert codes[("gid://shopify/Product/10", "gid://shopify/ProductVariant/1")] == "tee-tee-s"
    assert codes[("gid://shopify/Product/10", "gid://shopify/ProductVariant/2")] == "tee-2"
    groups = {r.product_id: (r.item_group, r.rule) for r in C.item_group(cur).collect()}
    assert groups["gid://shopify/Product/10"] == ("Merch", "mapped")
    assert groups["gid://shopify/Product/900"] == ("Donation", "gift")
    rejects = C.duplicate_sku_rejects(cur).collect()
    assert [(r.variant_id, r.first_variant_id) for r in rejects] == [
        ("gid://shopify/ProductVariant/3", "gid://shopify/ProductVariant/1")]


def test_attribute_values_first_spelling_wins_and_conflicts(spark):
    cur = _catalog(spark)
    vals = sorted((r.attribute, r.rank, r.value) for r in C.attribute_values(cur).collect())
    assert vals == [("Color", 0, "Red"), ("Color", 1, "Blue"),
                    ("Size", 0, "S"), ("Size", 1, "M"), ("Size", 2, "L")]
    conflicts = [(r.attribute, r.value, r.kept) for r in C.attribute_spelling_conflicts(cur).collect()]
    assert conflicts == [("Color", "RED", "Red")]


def test_unique_abbr_numbers_clashes_in_rank_order(spark):
    stem = "x" * 140
    want = [("S", "S"), (stem + "a", stem), (stem + "b", stem[:139] + "1"), (stem + "c", stem[:139] + "2"),
            (stem[:139] + "2", stem[:139] + "3"), (stem + "d", stem[:139] + "4"), ("S1", "S1"), ("", "v")]
    rows = [("Size", v, i) for i, (v, _) in enumerate(want)] + [("Color", "S", 0)]
    got = {(r.attribute, r.value): r.abbr for r in C.unique_abbr(spark.createDataFrame(rows, "attribute string, value string, rank bigint")).collect()}
    assert got == {("Size", v): a for v, a in want} | {("Color", "S"): "S"}


def test_attribute_merge_keeps_existing_and_appends(spark):
    existing = spark.createDataFrame(
        [("1", "Size", "Small", "S", 0), ("2", "Size", "small", "SM", 1), ("3", "Size", "Large", "", 2), ("4", "Size", None, "N", 3),
         ("5", "Size", "Medium", "S", 4), ("6", "Unused", "A", "A", 0)],
        "name string, attribute string, value string, abbr string, position bigint")
    new = spark.createDataFrame([("Size", "S", 0), ("Size", "LARGE", 1), ("Size", "XL", 2)], "attribute string, value string, rank bigint")
    got = [tuple(r) for r in C.attribute_merge(existing, new).orderBy("rank").collect()]
    assert got == [("Size", "Small", "S", 0, "existing"), ("Size", "Large", "Large", 1, "existing"), ("Size", "Medium", "Medium", 2, "existing"),
                   ("Size", "S", "S1", 3, "new"), ("Size", "XL", "XL", 4, "new")]


def test_item_and_price_plans_against_snapshot(spark):
    cur = _catalog(spark)
    erp = spark.createDataFrame(
        [("tee", "Tee", "gid://shopify/Product/10", None, None, 1, "Merch", 0, None, 10.0, None),
         ("11", "Card", None, None, None, 0, "Products", 0, "web-11", 5.0, None)],
        "item_code string, item_name string, shopify_product_id string, shopify_variant_id string, "
        "variant_of string, has_variants int, item_group string, disabled int, website_item string, "
        "standard_rate double, modified timestamp")
    prices = spark.createDataFrame([("p1", "11", "Standard Selling", 10.0, "CAD")],
                                   "name string, item_code string, price_list string, "
                                   "price_list_rate double, currency string")
    items = {r.product_id: r.action for r in C.item_upsert(cur, erp).collect()}
    assert items == {"gid://shopify/Product/10": "update", "gid://shopify/Product/11": "link",
                     "gid://shopify/Product/900": "insert"}
    variants = {r.variant_id: r.action for r in C.variant_upsert(cur, erp).collect()}
    assert variants["gid://shopify/ProductVariant/3"] == "reject"
    plan = {r.item_code: (r.action, r.changed) for r in C.price_upsert(cur, erp, prices).collect()}
    assert plan["11"] == ("update", False)
    assert plan["gift"] == ("insert", None)
    listings = {r.item_code: r.action for r in C.listing_upsert(cur, erp).collect()}
    assert listings["11"] == "update" and listings["tee"] == "insert"
    assert C.listing_upsert(cur, erp, publish=False).count() == 0


def test_a_code_is_inserted_once_and_priced_once(spark):
    """Two new variants share a code with one that the ERP has, and a third product's main item has that code as well."""
    def variant(i, sku, price):
        return _variant(f"gid://shopify/ProductVariant/{i}", sku, sku, [("Size", sku + str(i))], price)

    docs = [_product("gid://shopify/Product/1", "Tee", ["Size"], [variant(1, "S", "1.00"), variant(2, "S", "2.00"), variant(3, "L", "3.00")], "tee"),
            _product("gid://shopify/Product/2", "Tee", ["Size"], [variant(4, "S", "4.00"), variant(5, "M", "5.00")], "tee"),
            _product("gid://shopify/Product/3", "Tee M", ["Title"], [_variant("gid://shopify/ProductVariant/6", "", "Default Title", [], "6.00")], "tee-m")]
    cur = C.current_products(frame(spark, "shop_products", docs), gift_products(spark))
    erp = frame(spark, "erp_items", [{"item_code": "tee-s", "shopify_variant_id": "gid://shopify/ProductVariant/2", "has_variants": 0}])
    plan = {r.variant_id[-1]: (r.action, r.item_code) for r in C.variant_upsert(cur, erp).collect()}
    assert plan == {"1": ("reject", "tee-s"), "2": ("update", "tee-s"), "3": ("insert", "tee-l"), "4": ("reject", "tee-s"), "5": ("insert", "tee-m")}
    prices = [(r.item_code, float(r.price_list_rate)) for r in C.price_upsert(cur, erp, frame(spark, "erp_item_prices", [])).collect()]
    assert sorted(prices) == [("tee-l", 3.0), ("tee-m", 6.0), ("tee-s", 2.0)]
