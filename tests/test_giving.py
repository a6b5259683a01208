"""Reports over gifts, sales orders and prices, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from gyre.operators import catalog as C
from gyre.operators import events as E
from gyre.operators import giving as V
from gyre.operators import orders as O
from gyre.operators import sales as S
from gyre.operators.prices import price_at_order
from gyre.plans import loads, sales
from tests.fixtures import GIFT, MERCH, frame, gift_products, line, order

DONATIONS = "campaign string, donation_date string, contact string"


def test_reach_grows_with_later_runs_and_stays_near_the_exact_number(spark, scratch):
    rng = random.Random(1)
    rows = [(rng.choice(["Water", "Trees", None]), f"{rng.choice([2022, 2023])}-{rng.randrange(1, 13):02}-05", f"c{rng.randrange(3000)}") for _ in range(20000)]
    rows += [("Water", "2023-13-01", "x"), ("Water", None, "x"), ("Water", "2023-01-01", " "), ("Water", "2023-01-01", None)]
    exact = {}
    for campaign, day, contact in rows:
        if contact and contact.strip() and day and day[5:7] < "13":
            at = int(day[:4]) * 12 + int(day[5:7])
            exact.setdefault((campaign, at), [set(), set()])[0].add(contact)
    for (campaign, at), (_, year) in exact.items():
        year.update(*(exact[campaign, x][0] for x in range(at - 11, at + 1) if (campaign, x) in exact))
    parts = [rows[:12000], rows[8000:]]
    for i, part in enumerate(parts):
        gifts = spark.createDataFrame(part, DONATIONS).withColumn("modified", F.lit(f"2024-01-0{i + 1}").cast("timestamp"))
        gifts.write.mode("append").parquet(f"{scratch}/erp_donations.parquet")
        found = loads.run_donor_reach(spark, scratch, f"{scratch}/out")
    got = {(r.campaign, int(r.month[:4]) * 12 + int(r.month[5:])): (r.donors_month, r.donors_12_months) for r in found.collect()}
    assert got.keys() == exact.keys()
    assert all(abs(n - len(s)) <= max(1, 0.05 * len(s)) for key, pair in got.items() for n, s in zip(pair, exact[key]))


def test_streaks_of_monthly_gifts(spark):
    days = {"a": ["2022-11-30", "2022-12-01", "2022-12-31", "2023-01-15", "2023-03-01"], "b": ["2023-04-01"], "c": ["2023-05-01", "2023-02-30", ""]}
    gifts = spark.createDataFrame([(k, d) for k, x in days.items() for d in x], "donor_key string, donation_date string")
    assert sorted(map(tuple, V.recurring_streaks(gifts).collect())) == [
        ("a", "2022-11", "2023-01", 3, 4, False), ("a", "2023-03", "2023-03", 1, 1, True),
        ("b", "2023-04", "2023-04", 1, 1, False), ("c", "2023-05", "2023-05", 1, 1, False)]


def test_streaks_read_their_gifts_once(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(row):
        read.add(1)
        return row

    days = [("a", "2023-01-01"), ("a", "2023-02-01"), ("b", "2023-05-01")]
    gifts = spark.createDataFrame(spark.sparkContext.parallelize(days, 1).map(noted), "donor_key string, donation_date string")
    found = V.recurring_streaks(gifts, loads.materialize).collect()
    assert sorted(map(tuple, found)) == [("a", "2023-01", "2023-02", 2, 2, True), ("b", "2023-05", "2023-05", 1, 1, False)]
    assert read.value == len(days)


def test_gifts_are_the_same_when_the_gate_comes_before_the_current_version(spark):
    rng = random.Random(4)
    lines = [line("l1", "Mug", MERCH), line("l2", "Gift", GIFT, "5"), line("l3", "Tip", None, "2"), line("l4", "recurring", GIFT, None)]
    docs = [order(f"o{rng.randrange(150)}", rng.sample(lines, rng.randrange(5)), rng.choice(["PAID", "REFUNDED", None]), rng.choice(["2024-03-01T10:00:00Z", None]),
                  f"2024-03-0{rng.randrange(1, 4)} 11:00:00", rng.random() < 0.1, rng.choice(["c1", "", None]), rng.choice(["a@x", None])) for _ in range(400)]
    orders = frame(spark, "shop_orders", docs + docs[:50])
    email = O.donor_columns()["email"]
    late = O.kept_headers(O.current_headers(orders, gift_products(spark))).withColumn("donor", email)
    early = O.kept_headers(O.current_headers(orders, gift_products(spark), for_gifts={"donor": email}))
    found = [O.gift_rows(x, keep=["donor", "processed_at", "reason"]).drop("line_pos").collect() for x in (late, early)]
    assert len(found[0]) > 10
    assert sorted(map(repr, found[0])) == sorted(map(repr, found[1]))


def test_receipts_add_up_and_take_the_newest_address(spark):
    columns = ["contact_key", "order_id", "processed_at", "donation_date", "currency", "amount", *V.RECEIPT_FIELDS]
    rows = [("c1", "o1", "2023-01-05T00:00:00Z", "2023-01-05", "CAD", "5", "Old", "a@x", "1", "", "", "", ""),
            ("c2", "o2", "2023-02-05T00:00:00Z", "2023-02-05", "CAD", "7", "New", None, None, "", "", "", ""),
            ("c2", "o3", None, "2023-03-05", "CAD", "1", "None", "", "", "", "", "", ""),
            ("c2", "o4", "2024-02-05T00:00:00Z", "soon", "CAD", "9", "Never", "", "", "", "", "", "")]
    gifts = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).withColumn("amount", F.col("amount").cast("decimal(20,6)"))
    persons = spark.createDataFrame([("c1", "p"), ("c2", "p")], "contact_key string, person_id string")
    found = V.annual_receipts(gifts, persons).collect()
    assert [tuple(r)[:8] for r in found] == [("p", 2023, "CAD", 3, Decimal(13), "New", None, None)]


def test_price_at_order_equals_a_search_through_all_versions(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(days=rng.randrange(120)) for _ in range(60)]
    versions = [(f"v{rng.randrange(4)}", at, rng.choice(["ACTIVE", "DRAFT"]), rng.choice(["1.00", "2.50", "", None, "n/a"])) for at in times]
    docs = [{"id": "p", "status": status, "landed_at": str(at), "variants": {"edges": [{"node": {"id": v, "price": price}}, {"node": None}]}} for v, at, status, price in versions]
    asked = [(str(i), 0, f"v{rng.randrange(5)}", rng.choice(["soon", None]) if i % 10 == 0 else f"{start + dt.timedelta(days=rng.randrange(-9, 130)):%Y-%m-%dT%H:%M:%SZ}") for i in range(200)]
    lines = spark.createDataFrame(asked, "order_id string, line_pos bigint, variant_id string, processed_at string").withColumn("rate", F.lit(1).cast("decimal(38,6)"))

    def value(price):
        return Decimal(price) if price and price[0].isdigit() else Decimal(0)

    want = {}
    for order_id, _, variant, processed in asked:
        own = sorted((at, status, value(price)) for v, at, status, price in versions if v == variant)
        own = [x for i, x in enumerate(own) if i == 0 or x[0] != own[i - 1][0]]
        if not own or processed in ("soon", None):
            want[order_id] = (None, None, None, False)
            continue
        ordered = dt.datetime.strptime(processed, "%Y-%m-%dT%H:%M:%SZ")
        at, _, price = ([x for x in own if x[0] <= ordered] or own[:1])[-1]
        want[order_id] = (price, price - 1, at, at <= ordered)
    got = price_at_order(lines, frame(spark, "shop_products", docs)).collect()
    assert {r.order_id: (r.list_price, r.discount, r.version_landed_at, r.in_time) for r in got} == want and len(got) == len(asked)


def test_properties_that_are_no_whole_object_are_set_aside(spark, scratch):
    texts = ['{"a": 1, "b": "2", "c": null, "d": {"a": 5}}', '{"a": 2.5, "A": true}', "{}", '{"a": 1, "a": 2}', None, "", "[1]", "7", '{"a": 1} x', '{"a":1},{"b":2}', '{"a":1}],[2', "{a: 1}"]
    events = spark.createDataFrame([("t", x) for x in texts], "event_type string, props string")
    found = {r.field: (r.n, r.n_numbers) for r in E.event_props(events).collect()}
    assert found == {"a": (3, 3), "b": (1, 0), "c": (1, 0), "d": (1, 0), "A": (1, 0), None: (8, 0)}
    rejects = loads.run_event_rejects(events, scratch)
    assert rejects.count() == spark.read.parquet(f"{scratch}/event_rejects").where("reason is not null").count() == 8


def test_written_sales_orders_are_compared_with_the_shop(spark):
    docs = [order(x, [line("a", "Mug", MERCH)], status="REFUNDED" if x == "refunded" else "PAID") for x in ("ok", "draft", "missing", "twice", "changed", "refunded")]
    headers = O.current_headers(frame(spark, "shop_orders", [*docs, order("gift", [line("a", "Gift", GIFT)])]), gift_products(spark))
    lookup = spark.createDataFrame([("product", MERCH, "mug")], "kind string, source_id string, item_code string")
    shop = S.sales_orders(headers, lookup, frame(spark, "erp_customers", []))
    written = [("ok", 10, 1), ("draft", 10, 0), ("twice", 10, 1), ("twice", 10, 1), ("changed", 11, 1), ("refunded", 10, 1), ("gift", 10, 1), ("gone", 1, 1), ("missing", 10, 2)]
    erp = frame(spark, "erp_sales_orders", [{"name": str(i), "shopify_order_id": a, "grand_total": float(b), "currency": "cad", "docstatus": c} for i, (a, b, c) in enumerate(written)])
    found = {r.shopify_order_id: (r.status, r.payable) for r in S.sales_order_reconciliation(headers, shop, erp).collect()}
    assert found == {"ok": ("ok", True), "draft": ("ok", False), "missing": ("missing", False), "twice": ("duplicate", False), "changed": ("changed", False),
                     "refunded": ("not_collected", False), "gift": ("no_items", False), "gone": ("unknown", False)}


def test_collections_count_products_and_sales(spark):
    def product(i, status, *nodes):
        return {"id": i, "status": status, "title": i, "landed_at": "2024-01-01 00:00:00", "collections": {"edges": [{"node": n and {"handle": n[0], "title": n[1]}} for n in nodes]}}

    products = C.current_products(frame(spark, "shop_products", [
        product(MERCH, "ACTIVE", ("a", "B"), ("a", "A"), None, ("", "x"), ("b", None)), product("other", "ARCHIVED", ("a", None), ("c", "C"))]), gift_products(spark), True)
    docs = [order("o1", [line("1", "Mug", MERCH, quantity=2), line("2", "Mug", MERCH)]), order("o2", [line("1", "Mug", MERCH)], status="PENDING"), order("o3", [line("1", "x", "other")])]
    found = {r.handle: tuple(r)[1:] for r in S.collection_sales(products, O.current_headers(frame(spark, "shop_orders", docs), gift_products(spark))).collect()}
    assert found == {"a": ("A", 2, 1, 2, 4, 30), "b": (None, 1, 1, 1, 3, 20), "c": ("C", 1, 0, 1, 1, 10)}


def test_migration_finds_new_items_and_customers_and_runs_once(spark, sf_tiny, scratch):
    planned = loads.shop_migration(spark, sf_tiny)
    n = planned.count()
    assert n > sales.sales_orders(spark, sf_tiny).join(spark.read.parquet(f"{sf_tiny}/erp_sales_orders.parquet"), "shopify_order_id", "left_anti").count()
    assert planned.where("customer_is_new and shopify_customer_id is null").count() == 0 < planned.where("customer_is_new").count()
    loads.run_shop_migration(spark, sf_tiny, scratch)
    written = spark.read.parquet(f"{scratch}/erp_sales_orders")
    assert written.count() == n and written.select("shopify_order_id").exceptAll(planned.select("shopify_order_id")).count() == 0
    assert loads.run_shop_migration(spark, sf_tiny, scratch, dry_run=True).count() == 0
