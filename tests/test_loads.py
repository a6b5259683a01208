"""Batch loads write, and a second run over the same input and output plans nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from gyre.operators import customers as K
from gyre.operators import loads as L
from gyre.operators import orders as O
from gyre.operators import people as P
from gyre.operators import sales as S
from gyre.plans import loads
from gyre.plans import gifts as gift_plans
from gyre.sources.landed import land, read_landing
from tests.fixtures import GIFT, frame, gift_products, line, order


def test_gift_sync_writes_once_and_stores_cursor(spark, sf_tiny, scratch):
    out = f"{scratch}/out"
    dry = loads.run_gift_sync(spark, sf_tiny, out, dry_run=True)
    n_plan = dry.plan.count()
    assert n_plan > 0
    assert loads.stored_cursor(spark, out) is None
    first = loads.run_gift_sync(spark, sf_tiny, out)
    assert first.plan.count() == n_plan
    written = spark.read.parquet(f"{out}/erp_donations")
    assert written.count() == n_plan
    assert written.groupBy("shopify_order_id", "shopify_line_item_id").count().where("count > 1").count() == 0
    assert loads.stored_cursor(spark, out) is not None
    second = loads.run_gift_sync(spark, sf_tiny, out, since="2020-01-01")
    assert second.plan.count() == 0
    stats = {(r.entity, r.action): r.n for r in first.counters.collect()}
    assert stats[("gift", "created")] == n_plan
    assert sum(n for (e, a), n in stats.items() if e == "order" and a != "seen") == stats[("order", "seen")]


def test_gifts_are_written_whole_with_their_tags_and_counted_on_the_way(spark, sf_tiny, scratch):
    out = f"{scratch}/out"
    run = loads.run_gift_sync(spark, sf_tiny, out)
    assert sorted(map(tuple, run.counters.collect())) == sorted(map(tuple, gift_plans.run_stats(spark, sf_tiny).collect()))
    assert loads.run_gift_tag_upsert(spark, sf_tiny, out, dry_run=True).join(run.written["erp_donations"], F.col("donation") == F.col("name")).count() == 0
    loads.run_membership_sync(spark, sf_tiny, out)
    planned = loads.gift_load(spark, sf_tiny)
    written = spark.read.parquet(f"{out}/erp_donations")
    assert set(planned.columns) < set(written.columns)
    texts = [c for c, kind in planned.dtypes if kind == "string"]
    assert written.count() == planned.count() and written.select(*texts).exceptAll(planned.select(*texts)).count() == 0
    again = loads.run_gift_sync(spark, sf_tiny, out, since="2020-01-01")
    assert {r.n for r in again.counters.where("action in ('created', 'applied')").collect()} == {0}


def test_a_run_over_new_partitions_writes_the_gifts_of_a_full_run(spark, sf_tiny, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    orders = spark.read.parquet(f"{sf_tiny}/shop_orders.parquet")
    for part in ("landed_at < '2024-06-01'", "landed_at >= '2024-06-01'"):
        land(orders.where(part), landing)
        loads.run_gift_sync(spark, sf_tiny, out, landing=landing)
    key = ["shopify_order_id", "shopify_line_item_id"]
    written = spark.read.parquet(f"{out}/erp_donations").select(*key)
    assert gift_plans.gift_sync(spark, sf_tiny).select(*key).exceptAll(written).count() == 0
    since = spark.sql("select unix_micros(timestamp'2024-06-01 12:00:00')").first()[0]
    late = read_landing(spark, landing, "shop_orders", since)
    assert late.count() == orders.where("landed_at >= '2024-06-01'").count()
    scan = [x for x in late._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in x]
    assert scan and all("landing_day" in x.split("PartitionFilters")[1] for x in scan)


def test_customers_of_one_name_keep_their_own_keys(spark, sf_tiny, scratch):
    root, out = f"{scratch}/data", f"{scratch}/out"
    for name in ("shop_orders", "erp_customers", "erp_addresses"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    same = spark.read.parquet(f"{sf_tiny}/shop_customers.parquet").withColumns({"firstName": F.lit("Ada"), "lastName": F.lit("Lovelace")})
    same.write.parquet(f"{root}/shop_customers.parquet")
    new = loads.run_customer_sync(spark, root, out).written["erp_customers"]
    assert new.count() == new.select("name").distinct().count() > 1
    loads.run_address_upsert(spark, root, out)
    assert loads.run_address_upsert(spark, root, out).count() == 0


def test_gift_sync_plan_matches_run_counters(spark, sf_tiny):
    plan = gift_plans.gift_sync(spark, sf_tiny)
    stats = {(r.entity, r.action): r.n for r in gift_plans.run_stats(spark, sf_tiny).collect()}
    assert plan.count() == stats[("gift", "created")]
    new = loads.contact_load(spark, sf_tiny).where("source = 'Shopify'")
    assert new.count() == stats[("contact", "created")]
    assert plan.where("contact_is_new").count() > 0


def test_customer_sync_twice(spark, sf_tiny, scratch):
    out = f"{scratch}/out"
    first = loads.run_customer_sync(spark, sf_tiny, out)
    n = first.plan.count()
    assert n > 0
    assert spark.read.parquet(f"{out}/erp_customers").count() == n
    assert spark.read.parquet(f"{out}/erp_addresses").count() == first.plan.where("has_address").count()
    assert loads.run_customer_sync(spark, sf_tiny, out).plan.count() == 0


def test_sales_order_backfill_twice(spark, sf_tiny, scratch):
    out = f"{scratch}/out"
    first = loads.run_sales_order_backfill(spark, sf_tiny, out)
    n = first.plan.count()
    assert n > 0
    items = spark.read.parquet(f"{out}/erp_sales_order_items")
    assert items.select("order_id").distinct().count() == n
    assert loads.run_sales_order_backfill(spark, sf_tiny, out).plan.count() == 0
    stats = {r.action: r.n for r in first.counters.collect()}
    assert stats["created"] == n
    assert stats["seen"] == sum(v for k, v in stats.items() if k != "seen")


def test_membership_sync_twice(spark, sf_tiny, scratch):
    out = f"{scratch}/out"
    first = loads.run_membership_sync(spark, sf_tiny, out)
    n = first.plan.count()
    assert n > 0
    assert first.plan.where(F.col("source") != "Patreon").count() == 0
    assert loads.run_membership_sync(spark, sf_tiny, out).plan.count() == 0


def test_second_catalog_run_inserts_nothing(spark, sf_tiny, scratch):
    out = f"{scratch}/out"
    first = loads.run_catalog_sync(spark, sf_tiny, out)
    assert first.plan.where("action = 'insert' and target = 'item'").count() > 0
    items, prices = first.written["erp_items"], first.written["erp_item_prices"]
    before = spark.read.parquet(f"{sf_tiny}/erp_items.parquet")
    assert before.join(items, "item_code", "left_anti").count() == 0
    assert items.groupBy("item_code").count().where("count > 1").count() == 0
    second = loads.run_catalog_sync(spark, sf_tiny, out)
    assert second.plan.where("action = 'insert' and target in ('item', 'price', 'listing')").count() == 0
    assert second.written["erp_items"].drop("modified").exceptAll(items.drop("modified")).count() == 0
    assert second.written["erp_item_prices"].exceptAll(prices).count() == 0
    listings = first.written["erp_listings"]
    assert listings.where("published and route <> ''").count() > 0 and second.written["erp_listings"].exceptAll(listings).count() == 0
    values = [x.written["erp_item_attributes"].select("attribute", "value", "abbr", "position") for x in (first, second)]
    assert values[0].count() > 0 and values[1].exceptAll(values[0]).count() == 0


def test_addresses_and_tags_are_written_once(spark, sf_small, scratch):
    out = f"{scratch}/out"
    assert loads.run_address_upsert(spark, sf_small, out, dry_run=True).count() > 0
    assert loads.run_address_upsert(spark, sf_small, out).count() > 0
    assert loads.run_address_upsert(spark, sf_small, out).count() == 0
    assert loads.run_gift_tag_upsert(spark, sf_small, out).where("donation is not null").count() > 0
    assert loads.run_gift_tag_upsert(spark, sf_small, out).where("donation is not null").count() == 0


def test_scheduled_run_writes_what_the_earlier_one_missed(spark):
    early, late = "2024-12-20 10:00:00", "2025-01-10 10:00:00"
    docs = [order("seen", [line("a", "Gift", GIFT)], processed="2024-12-18T00:00:00Z", landed=early),
            order("seen", [line("a", "Gift", GIFT, amount="99.00")], processed="2024-12-18T00:00:00Z", landed=late),
            order("paid-late", [line("b", "Gift", GIFT)], status="PENDING", processed="2024-12-15T00:00:00Z", landed=early),
            order("paid-late", [line("b", "Gift", GIFT)], processed="2024-12-15T00:00:00Z", landed=late),
            order("new", [line("c", "Gift", GIFT)], processed="2025-01-09T00:00:00Z", landed=late),
            order("loaded", [line("d", "Gift", GIFT)], processed="2025-01-09T00:00:00Z", landed=late)]
    orders = frame(spark, "shop_orders", docs)
    headers = [O.current_headers(x, gift_products(spark)) for x in (orders.where("landed_at < '2025-01-01'"), orders)]
    contacts = spark.createDataFrame([], "name string, shopify_customer_id string")
    donations = spark.createDataFrame([("loaded", "d")], "shopify_order_id string, shopify_line_item_id string")
    assert {r.shopify_order_id: r.passed for r in L.scheduled_gifts(*headers, contacts, donations).collect()} == {"paid-late": True, "new": False}
    nothing = L.scheduled_gifts(headers[0].limit(0), headers[1], contacts, donations)
    assert {r.shopify_order_id: r.passed for r in nothing.collect()} == {"seen": False, "paid-late": False, "new": False}


def test_missing_tags_per_loaded_and_coming_gift(spark):
    docs = [order("o1", [line("a", "Gift", GIFT, tags=["Water", "POS"])]), order("o2", [line("b", "Gift", GIFT, tags=["Water"])]),
            order("o3", [line("c", "Gift", GIFT, tags=["Water"])], processed=None)]
    headers = O.current_headers(frame(spark, "shop_orders", docs), gift_products(spark))
    donations = spark.createDataFrame([("d1", "o1", "a"), ("d2", "o1", "a"), ("d3", None, "b")],
                                      "name string, shopify_order_id string, shopify_line_item_id string")
    tags = spark.createDataFrame([("d1", "Water"), ("d1", "Water"), ("d1", "pos"), ("d2", "POS")], "donation string, tag string")
    found = {(r.shopify_order_id, r.donation, r.tag) for r in L.gift_tag_upsert(headers, donations, tags).collect()}
    assert found == {("o1", "d1", "POS"), ("o1", "d2", "Water"), ("o2", None, "Water")}


def test_people_are_linked_through_chains_of_emails(spark):
    store = spark.createDataFrame([("c1", "a@x"), ("c1", "b@x"), ("guest:o", " B@X "), ("c2", None), ("c3", "")], "contact_key string, email string")
    members = spark.createDataFrame([("patreon:1", "c@x"), ("patreon:2", "z@x")], "contact_key string, email string")
    chain = [(f"erp:{i:02}", f"{i}@y", f"erp:{i + 1:02}") for i in range(20)]
    erp = spark.createDataFrame([("erp:A", "c@x", "guest:o"), ("erp:B", "q@x", "gone"), ("erp:C", "r@x", "gone"), *chain],
                                "contact_key string, email string, same_as string")
    found = {r.contact_key: (r.person_id, r.n_records) for r in P.donor_merge(store, members, erp, loads.materialize).collect()}
    want = {k: ("c1", 4) for k in ("c1", "guest:o", "patreon:1", "erp:A")} | {k: (k, 1) for k in ("c2", "c3", "patreon:2", "erp:B", "erp:C")}
    assert found == want | {x[0]: ("erp:00", 20) for x in chain}


def test_emails_of_one_contact_take_no_links(spark):
    columns, stored = "contact_key string, email string", []

    def keep(found):
        stored.append(loads.materialize(found))
        return stored[-1]

    own = [(f"c{i}", f"{i}@x") for i in range(5)]
    store = spark.createDataFrame([*own, *own, ("c1", "shared@x"), ("c3", "Shared@x"), (None, "0@x")], columns)
    erp = spark.createDataFrame([], f"{columns}, same_as string")
    found = {(r.contact_key, r.person_id, r.n_records) for r in P.donor_merge(store, spark.createDataFrame([], columns), erp, keep).collect()}
    assert found == {("c0", "c0", 1), ("c1", "c1", 2), ("c2", "c2", 1), ("c3", "c1", 2), ("c4", "c4", 1)}
    links = stored[1]
    assert {tuple(x) for x in links.collect()} == {("c1", "c3"), ("c3", "c1")}


def test_contacts_written_equal_the_counter_and_are_found_again(spark, sf_tiny, scratch):
    out = f"{scratch}/out"

    def created(run):
        return {(r.entity, r.action): r.n for r in run.counters.collect()}[("contact", "created")]

    first = loads.run_gift_sync(spark, sf_tiny, out)
    assert spark.read.parquet(f"{out}/erp_contacts").count() == created(first) > 0
    n_noted = spark.read.parquet(f"{out}/order_quarantine").count()
    assert created(loads.run_gift_sync(spark, sf_tiny, out, since="2020-01-01")) == 0
    assert spark.read.parquet(f"{out}/order_quarantine").count() == n_noted


def test_runs_over_a_growing_table_write_the_gifts_of_one_full_run(spark, sf_small, scratch):
    out, root = f"{scratch}/out", f"{scratch}/early"
    for name in ("gift_products", "erp_contacts", "erp_donations", "erp_gift_tags"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    orders = spark.read.parquet(f"{sf_small}/shop_orders.parquet")
    orders.where("landed_at < '2024-06-01'").write.parquet(f"{root}/shop_orders.parquet")
    loads.run_gift_sync(spark, root, out)
    loads.run_gift_sync(spark, sf_small, out)
    key = ["shopify_order_id", "shopify_line_item_id"]
    written = spark.read.parquet(f"{out}/erp_donations").select(*key)
    assert written.count() == written.distinct().count()
    assert gift_plans.gift_sync(spark, sf_small).select(*key).exceptAll(written).count() == 0


def test_donor_retention_counts_years(spark):
    rows = [("a", "2020-01-05"), ("a", "2021-02-01"), ("a", "2021-03-01"), ("b", "2020-05-05"), ("b", "2023-05-05"),
            (" ", "2020-01-01"), (None, "2020-01-01"), ("c", "2020-02-30"), ("c", None), ("c", "soon")]
    found = L.donor_retention(spark.createDataFrame(rows, "contact string, donation_date string")).orderBy("year")
    assert [tuple(x) for x in found.collect()] == [
        (2020, 2, 2, 0, 0, 0, None), (2021, 1, 0, 1, 0, 1, 0.5), (2022, 0, 0, 0, 0, 1, 0.0), (2023, 1, 0, 0, 1, 0, None)]


def test_reconciliation_names_what_is_wrong(spark, sf_tiny):
    gifts = [r for r in gift_plans.gift_sync(spark, sf_tiny).orderBy("shopify_line_item_id").collect() if r.amount][:4]
    missing, twice, changed, right = gifts

    def loaded(r, more=0.0):
        return (r.shopify_order_id, r.shopify_line_item_id, float(r.amount) + more, r.currency.lower(), "Shopify")

    rows = [loaded(twice), loaded(twice), loaded(changed, 1.0), loaded(right), ("o", "l", 1.0, "CAD", "Shopify"),
            (None, right.shopify_line_item_id, 1.0, "CAD", "Shopify"), ("o", "m", 1.0, "CAD", "Patreon")]
    donations = spark.createDataFrame(rows, "shopify_order_id string, shopify_line_item_id string, amount double, currency string, source string")
    found = {(r[0], r[1]): r.status for r in L.gift_reconciliation(gift_plans._headers(spark, sf_tiny), donations).collect()}
    status = [found[r.shopify_order_id, r.shopify_line_item_id] for r in gifts]
    assert status == ["missing", "duplicate", "changed", "ok"]
    assert found["o", "l"] == found[None, right.shopify_line_item_id] == "unknown"
    assert ("o", "m") not in found


def test_error_patterns_of_each_run(spark):
    """The messages are made up for the test."""
    rows = [("r1", 3, "order of 2024-01-05 failed"), ("r1", 4, "order of 2023-12-31 failed"), ("r1", 2, "x2024-01-05 2024-01-05_ 12024-01-05"),
            ("r1", 1, "z" * 200), ("r1", 5, "z" * 170), ("r2", 1, "(2024-01-05)")] + [("r3", i, f"error {i}") for i in range(20)]
    found = [tuple(r) for r in S.error_patterns(spark.createDataFrame(rows, "run string, seq bigint, error string")).orderBy("run", "rank").collect()]
    assert found[:4] == [("r1", "z" * 160, 2, 1), ("r1", "order of DATE failed", 2, 2),
                         ("r1", "x2024-01-05 2024-01-05_ 12024-01-05", 1, 3), ("r2", "(DATE)", 1, 1)]
    assert found[4:] == [("r3", f"error {i}", 1, i + 1) for i in range(15)]


def test_changed_and_new_addresses(spark):
    """The addresses are made up for the test."""
    def customer(i, line1="1 Main St", city="Town"):
        address = {"address1": line1, "city": city, "provinceCode": "ON", "country": "Canada", "zip": "A1A"}
        return {"id": i, "firstName": "Ada", "state": "ENABLED", "defaultAddress": address, "landed_at": "2024-01-01 00:00:00"}

    docs = [customer("same"), customer("moved", city="Port"), customer("new"), customer("gone", line1=" "), customer("stranger")]
    rows = K.customer_rows(K.current_customers(frame(spark, "shop_customers", docs)))
    known = spark.createDataFrame([("B", "same"), ("A", "moved"), ("A2", "moved"), ("N", "new"), ("G", "gone")], "name string, shopify_customer_id string")
    erp = [("a1", "B", "Shipping", "Town", "2024-01-02"), ("a2", "A", "Shipping", "Port", "2024-01-01"), ("a4", "A", "Shipping", "Town", "2024-01-02"),
           ("a3", "A", "Shipping", " Town ", "2024-01-02"), ("a5", "N", "Billing", "Town", "2024-01-02"), ("a6", "G", "Shipping", "Town", "2024-01-02")]
    erp = spark.createDataFrame(erp, "name string, customer string, address_type string, city string, modified string").selectExpr(
        "name", "customer", "address_type", "city", "timestamp(modified) modified", "'1 Main St ' address_line1", "string(null) address_line2",
        "'ON' state", "'Canada' country", "'A1A' pincode", "'' phone")
    found = {(r.shopify_customer_id, r.customer, r.action, r.address_name, r.city) for r in K.address_upsert(rows, known, erp).collect()}
    assert found == {("moved", "A", "update", "a3", "Port"), ("new", "N", "insert", None, "Town")}


def test_limited_runs_take_a_sample_of_the_full_plan(spark, sf_tiny):
    full = loads.run_customer_sync(spark, sf_tiny).plan
    some = loads.run_customer_sync(spark, sf_tiny, limit=30).plan
    assert 0 < some.count() <= 30 and some.exceptAll(full).count() == 0
    full = loads.run_sales_order_backfill(spark, sf_tiny).plan
    some = loads.run_sales_order_backfill(spark, sf_tiny, limit=40).plan
    assert 0 < some.count() <= 40 and some.exceptAll(full).count() == 0
    assert 0 < loads.run_catalog_sync(spark, sf_tiny, limit=5).plan.where("target = 'item'").count() <= 5
