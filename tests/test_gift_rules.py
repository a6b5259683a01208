"""Gift rules on small hand-built orders: versions, gate, tip, tags, donors."""

from __future__ import annotations

from decimal import Decimal

from gyre.operators import loads as L
from gyre.operators import orders as O
from gyre.plans import store_orders
from tests.fixtures import GIFT, GIFT_MONTHLY, MERCH, frame, gift_products, line, order


def _headers(spark, docs):
    return O.current_headers(frame(spark, "shop_orders", docs), gift_products(spark))


def test_current_version_is_latest_landing_then_smaller_status(spark):
    docs = [
        order("o1", [line("l1", "Gift", GIFT)], status="PENDING", landed="2024-03-01 10:00:00"),
        order("o1", [line("l1", "Gift", GIFT)], status="PAID", landed="2024-03-02 10:00:00"),
        order("o2", [line("l2", "Gift", GIFT)], status="REFUNDED", landed="2024-03-02 10:00:00"),
        order("o2", [line("l2", "Gift", GIFT)], status="PAID", landed="2024-03-02 10:00:00"),
        order("o2", [line("l2", "Gift", GIFT)], status=None, landed="2024-03-01 10:00:00"),
    ]
    cur = {r.order_id: r for r in O.current_orders(frame(spark, "shop_orders", docs)).collect()}
    assert cur["o1"].status == "PAID" and cur["o1"].n_rows == 2 and cur["o1"].status_changed
    assert cur["o2"].status == "PAID" and cur["o2"].n_versions == 2 and cur["o2"].n_rows == 3


def test_gate_reasons_in_order_of_precedence(spark):
    docs = [
        order("t", [line("a", "Gift", GIFT)], test=True, status="pending"),
        order("u", [line("b", "Gift", GIFT)], status=None),
        order("p", [line("c", "Gift", GIFT)], status=" paid "),
        order("m", [line("d", "Mug", MERCH)]),
        order("n", [line("e", "Gift", GIFT)], status="PARTIALLY_PAID", test=None),
    ]
    got = {r.order_id: (r.reason, r.kept, r.n_gift_lines)
           for r in O.order_gate(_headers(spark, docs)).collect()}
    assert got == {"t": ("test", False, 1), "u": ("unpaid", False, 1), "p": ("kept", True, 1),
                   "m": ("not_gift", False, 0), "n": ("kept", True, 1)}


def test_tip_folds_into_first_gift_line_only(spark):
    docs = [order("o1", [
        line("m", "Mug", MERCH, amount="12.00"),
        line("g1", "Gift", GIFT, amount="25.00"),
        line("t1", " Tip ", None, amount="3.50"),
        line("g2", "Monthly Gift", GIFT_MONTHLY, amount="10.00"),
        line("t2", "tip", None, amount="9.99"),
    ])]
    h = _headers(spark, docs)
    rows = {r.shopify_line_item_id: r for r in O.gift_fact(h).collect()}
    assert rows["g1"].amount == Decimal("28.500000") and rows["g1"].includes_tip
    assert rows["g2"].amount == Decimal("10.000000") and not rows["g2"].includes_tip
    assert rows["g2"].donation_type == "Recurring" and rows["g1"].donation_type == "One-time"
    tip = O.tip_lines(h).collect()[0]
    assert (tip.tip_line_id, tip.tip_pos, tip.n_tip_lines) == ("t1", 2, 2)
    separate = O.gift_fact(h, tip_mode="separate").collect()
    assert sum(r.amount for r in separate) == sum(r.amount for r in rows.values())
    assert {r.shopify_line_item_id for r in separate} == {"g1", "g2", "t1"}
    ignored = O.gift_fact(h, tip_mode="ignore").collect()
    assert sum(r.amount for r in ignored) == Decimal("35")


def test_bad_amounts_count_as_zero_and_currency_falls_back(spark):
    docs = [order("o1", [line("g1", "Gift", GIFT, amount="N/A", currency=""),
                         line("g2", "Gift", GIFT, amount=None), line("g3", "Gift", GIFT, amount="")])]
    rows = O.gift_fact(_headers(spark, docs)).collect()
    assert all(r.amount == 0 for r in rows)
    assert {r.currency for r in rows} == {"CAD"}


def test_recurring_by_line_name(spark):
    docs = [order("o1", [line("g1", "My RECURRING gift", GIFT)])]
    assert O.gift_fact(_headers(spark, docs)).first().donation_type == "Recurring"


def test_tags_product_then_order_first_occurrence_skip_list(spark):
    docs = [order("o1", [line("g1", "Gift", GIFT, tags=["Water", "Donate", "", "water"])],
                  tags=["Water", " Monthly ", "Campaigns", "donate"])]
    got = [(r.tag, r.tag_pos) for r in O.gift_tags(_headers(spark, docs)).orderBy("tag_pos").collect()]
    assert got == [("Water", 0), ("water", 3), (" Monthly ", 4), ("donate", 6)]


def test_label_strips_separator_for_empty_campaign(spark):
    df = spark.createDataFrame([("o", "l", "#1001", ""), ("o", "m", None, "Fund"), ("o", "n", "#1", "A B")],
                               "shopify_order_id string, shopify_line_item_id string, "
                               "shopify_order_name string, campaign string")
    got = {r.shopify_line_item_id: r.label for r in O.gift_label(df).collect()}
    assert got == {"l": "#1001", "m": "Fund", "n": "#1 · A B"}


def test_donor_name_chain_and_email_fallback(spark):
    docs = [
        order("a", [line("x", "Gift", GIFT)], first="  ", last=None, email="Jo.Doe@Example.org"),
        order("b", [line("y", "Gift", GIFT)], first=None, last=None, email="no-at-sign"),
        order("c", [line("z", "Gift", GIFT)], customer_id=None, email="@example.org"),
        order("d", [line("w", "Gift", GIFT)], company=" Acme "),
    ]
    got = {r.order_id: (r.donor_name, r.email, r.donor_type)
           for r in O.donor_fields(_headers(spark, docs)).collect()}
    assert got["a"] == ("jo.doe", "jo.doe@example.org", "Individual")
    assert got["b"] == ("gid://shopify/Customer/1", "no-at-sign", "Individual")
    assert got["c"] == ("Unknown Donor", "@example.org", "Individual")
    assert got["d"] == ("Ada Lovelace", "donor@example.org", "Organization")


def test_utc_date_of_offset_crosses_midnight(spark):
    docs = [order("a", [line("x", "Gift", GIFT)], processed="2024-03-01T22:30:00-05:00"),
            order("b", [line("y", "Gift", GIFT)], processed="2024-03-01 23:59:59"),
            order("c", [line("z", "Gift", GIFT)], processed="not a date at all")]
    got = {r.order_id: (r.utc_date, r.first10, r.differs)
           for r in O.order_dates(O.current_orders(frame(spark, "shop_orders", docs))).collect()}
    assert got == {"a": ("2024-03-02", "2024-03-01", True), "b": ("2024-03-01", "2024-03-01", False),
                   "c": ("not a date", "not a date", False)}


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    docs = [order("a", [line("x", "Gift", GIFT)], processed="2024-03-01T22:30:00-05:00"),
            order("b", [line("y", "Gift", GIFT)], processed="2024-03-01 23:30"),
            order("c", [line("z", "Gift", GIFT)], processed="2024-03-01T00:30+01:00"),
            order("d", [line("w", "Gift", GIFT)], processed="2024-03-01T23:59:59.5")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.append({r.order_id: r.utc_date for r in
                         O.order_dates(O.current_orders(frame(spark, "shop_orders", docs))).collect()})
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen[0] == {"a": "2024-03-02", "b": "2024-03-01", "c": "2024-02-29", "d": "2024-03-01"}
    assert seen[1] == seen[0] and seen[2] == seen[0]


def test_contacts_newest_and_resolution_with_a_hot_customer(spark):
    hot = "gid://shopify/Customer/7"
    docs = [order(f"o{i:03d}", [line(f"l{i}", "Gift", GIFT)], customer_id=hot,
                  processed=f"2024-01-{1 + i % 28:02d}T00:00:00Z") for i in range(60)]
    docs += [order("g1", [line("lg", "Gift", GIFT)], customer_id=None)]
    h = _headers(spark, docs)
    contacts = {r.contact_key: r for r in O.contacts_newest(h).collect()}
    assert contacts[hot].n_orders == 60
    assert contacts[hot].source_order_id == "o055"
    assert contacts["guest:g1"].n_orders == 1
    erp = spark.createDataFrame([], "name string, shopify_customer_id string")
    actions = {r.order_id: r.action for r in L.contact_resolution(h, erp).collect()}
    assert actions["o000"] == "created" and actions["g1"] == "created"
    assert sum(a == "reused_new" for a in actions.values()) == 59


def test_new_gifts_compare_two_columns_not_a_joined_string(spark):
    gifts = spark.createDataFrame([("a|b", "c", Decimal(1)), ("a", "b|c", Decimal(2))],
                                  "shopify_order_id string, shopify_line_item_id string, amount decimal(20,6)")
    loaded = spark.createDataFrame([("a|b", "c"), (None, "b|c")],
                                   "shopify_order_id string, shopify_line_item_id string")
    left = L.without_loaded(gifts, loaded).collect()
    assert [(r.shopify_order_id, r.shopify_line_item_id) for r in left] == [("a", "b|c")]


def test_donor_totals_group_by_identity_across_accounts(spark):
    docs = [
        order("o1", [line("a", "Gift", GIFT, amount="10.00"), line("b", "Gift", GIFT, amount="5.00")],
              customer_id="gid://shopify/Customer/1", email="Same@Example.org",
              processed="2024-01-05T10:00:00Z"),
        order("o2", [line("c", "Gift", GIFT, amount="7.00")], customer_id="gid://shopify/Customer/2",
              email=" same@example.org ", processed="2024-03-05T10:00:00Z"),
        order("o3", [line("d", "Gift", GIFT, amount="1.00")], customer_id=None, email=None,
              processed=None),
        order("o4", [line("e", "Mug", MERCH)], email="same@example.org"),
    ]
    got = {r.donor_key: r for r in O.donor_totals(_headers(spark, docs)).collect()}
    same = got["email:same@example.org"]
    assert (same.n_gifts, same.n_orders, same.amount) == (3, 2, Decimal("22.000000"))
    assert (same.first_date, same.last_date) == ("2024-01-05", "2024-03-05")
    guest = got["name:Unknown Donor"]
    assert (guest.n_gifts, guest.first_date, guest.last_date) == (1, None, None)
    assert set(got) == {"email:same@example.org", "name:Unknown Donor"}


def test_run_counters_equal_a_brute_force_count(spark):
    # A walk-in account with many orders, two guests, a customer with an
    # existing contact and one gift key already loaded.
    walk_in = "gid://shopify/Customer/77"
    docs = [order(f"w{i}", [line(f"w{i}g", "Gift", GIFT, tags=["Tag", "Donate", ""]),
                            line(f"w{i}t", "tip", None, amount="1.00")],
                  customer_id=walk_in, tags=["Tag", "Spring"])
            for i in range(12)]
    docs += [
        order("g1", [line("g1a", "Gift", GIFT)], customer_id=None, email="guest@example.org"),
        order("g2", [line("g2a", "Gift", GIFT), line("g2b", "Monthly", GIFT_MONTHLY)], customer_id=None),
        order("c1", [line("c1a", "Gift", GIFT)], customer_id="gid://shopify/Customer/5"),
        order("c2", [line("c2a", "Gift", GIFT)], customer_id="gid://shopify/Customer/5",
              processed="2019-12-31T23:00:00Z"),
        order("x1", [line("x1a", "Gift", GIFT)], status="PENDING"),
        order("x2", [line("x2a", "Gift", GIFT)], test=True),
        order("x3", [line("x3a", "Mug", MERCH)]),
    ]
    contacts = spark.createDataFrame(
        [("C-1", "gid://shopify/Customer/5"), ("C-2", ""), ("C-3", None)],
        "name string, shopify_customer_id string")
    donations = spark.createDataFrame(
        [("w0", "w0g"), ("g2", "g2b"), (None, "c1a")],
        "shopify_order_id string, shopify_line_item_id string")
    h = _headers(spark, docs)
    stats = {(r.entity, r.action): r.n for r in L.run_stats(h, contacts, donations).collect()}

    read = [d for d in docs if d["processedAt"] and d["processedAt"] >= "2020-01-01"]
    gate = {r.order_id: r.reason for r in O.order_gate(h).collect()}
    kept = [d for d in read if gate[d["id"]] == "kept"]
    loaded = {("w0", "w0g"), ("g2", "g2b")}
    gifts = [(d["id"], ln["node"]["id"]) for d in kept for ln in d["lineItems"]["edges"]
             if ln["node"]["product"] and ln["node"]["product"]["id"] in (GIFT, GIFT_MONTHLY)]
    created = [g for g in gifts if g not in loaded]
    tags = {(r.shopify_order_id, r.shopify_line_item_id) for r in O.gift_tags(h).collect()}
    n_tags = sum(1 for r in O.gift_tags(h).collect()
                 if (r.shopify_order_id, r.shopify_line_item_id) in set(created))
    guests = [d for d in kept if d["customer"] is None]
    new_customers = {d["customer"]["id"] for d in kept if d["customer"] is not None} - {
        "gid://shopify/Customer/5"}
    expected = {
        ("order", "seen"): len(read),
        ("order", "skipped_test"): sum(gate[d["id"]] == "test" for d in read),
        ("order", "skipped_unpaid"): sum(gate[d["id"]] == "unpaid" for d in read),
        ("order", "skipped_not_gift"): sum(gate[d["id"]] == "not_gift" for d in read),
        ("order", "transformed"): len(kept),
        ("contact", "created"): len(guests) + len(new_customers),
        ("contact", "reused"): len(kept) - len(guests) - len(new_customers),
        ("gift", "created"): len(created),
        ("gift", "skipped_existing"): len(gifts) - len(created),
        ("tag", "applied"): n_tags,
    }
    assert tags and stats == expected
    assert stats[("contact", "created")] == 3 and stats[("tag", "applied")] == 2 * 11 + 0


def test_lookback_finds_orders_paid_after_a_run_passed_them(spark):
    pending, paid = "2024-12-20 10:00:00", "2025-01-10 10:00:00"
    docs = [
        # Seen unpaid before the cursor, paid later: found.
        order("o1", [line("a", "Gift", GIFT)], status="PENDING", processed="2024-12-15T10:00:00Z", landed=pending),
        order("o1", [line("a", "Gift", GIFT)], status="PAID", processed="2024-12-15T10:00:00Z", landed=paid),
        # Same, but its gift is already loaded: nothing new to write.
        order("o2", [line("b", "Gift", GIFT)], status="PENDING", processed="2024-12-16T10:00:00Z", landed=pending),
        order("o2", [line("b", "Gift", GIFT)], status="PAID", processed="2024-12-16T10:00:00Z", landed=paid),
        # Processed before the look-back window.
        order("o3", [line("c", "Gift", GIFT)], status="PENDING", processed="2024-10-01T10:00:00Z", landed=pending),
        order("o3", [line("c", "Gift", GIFT)], status="PAID", processed="2024-10-01T10:00:00Z", landed=paid),
        # The unpaid copy landed only after the cursor.
        order("o4", [line("d", "Gift", GIFT)], status="PENDING", processed="2024-12-17T10:00:00Z",
              landed="2025-01-02 10:00:00"),
        order("o4", [line("d", "Gift", GIFT)], status="PAID", processed="2024-12-17T10:00:00Z", landed=paid),
    ]
    orders = frame(spark, "shop_orders", docs)
    donations = spark.createDataFrame([("o2", "b")], "shopify_order_id string, shopify_line_item_id string")
    got = [(r.order_id, r.old_status, r.status, r.n_new_gifts)
           for r in L.lookback_late_paid(orders, _headers(spark, docs), donations,
                                         "2025-01-01T00:00:00Z", 30).collect()]
    assert got == [("o1", "PENDING", "PAID", 1)]


def test_gifts_by_month_groups_both_sources_by_month(spark):
    store = spark.createDataFrame(
        [("One-time", "CAD", Decimal("10.5"), "2024-03-01"), ("One-time", "CAD", Decimal("4.5"), "2024-03-31"),
         ("Recurring", "CAD", Decimal("5"), "2024-04-02"), ("One-time", "CAD", Decimal("1"), "")],
        "donation_type string, currency string, amount decimal(20,6), donation_date string")
    member = spark.createDataFrame([("USD", Decimal("3"), "2024-03-15")],
                                   "currency string, amount decimal(20,6), donation_date string")
    got = {(r.month, r.source, r.donation_type): (r.n, r.amount)
           for r in L.gifts_by_month(store, member).collect()}
    assert got == {("2024-03", "Shopify", "One-time"): (2, Decimal("15.000000")),
                   ("2024-04", "Shopify", "Recurring"): (1, Decimal("5.000000")),
                   ("", "Shopify", "One-time"): (1, Decimal("1.000000")),
                   ("2024-03", "Patreon", "Recurring"): (1, Decimal("3.000000"))}


def test_allow_list_of_any_length_gives_the_same_gifts(spark):
    """Thousands of other products on the list, and repeated landed copies, change no gift."""
    lines = [line("l1", "Gift", GIFT), line("l2", "Mug", MERCH)]
    copies = frame(spark, "shop_orders", [order("o1", lines), order("o1", lines, landed="2024-03-02 11:00:00"), order("o2", [])])
    short = gift_products(spark)
    more = spark.range(10_000, 16_000).selectExpr("string(id) product_id", "'Other' title", "false recurring", "date(null) active_from")
    rows = [sorted(map(str, O.gift_rows(O.order_header(copies, x)).collect())) for x in (short, short.unionByName(more))]
    assert len(rows[0]) == 2 and rows[0] == rows[1]


def test_test_orders_and_unpaid_ones_pass_the_gate_when_asked(spark):
    docs = [order("paid", [line("1", "Gift", GIFT)]), order("test", [line("2", "Gift", GIFT)], test=True),
            order("open", [line("3", "Gift", GIFT)], status="PENDING"), order("both", [line("4", "Gift", GIFT)], status=None, test=True),
            order("shirt", [line("5", "Shirt", MERCH)])]
    orders = frame(spark, "shop_orders", docs)

    def kept(**options):
        return {r.order_id for r in O.kept_headers(O.current_headers(orders, gift_products(spark), **options)).collect()}

    assert kept() == {"paid"}
    assert kept(keep_test=True) == {"paid", "test"}
    assert kept(keep_unpaid=True) == {"paid", "open"}
    assert kept(keep_test=True, keep_unpaid=True) == {"paid", "test", "open", "both"}
    gifts = O.gift_fact(O.current_headers(orders, gift_products(spark), keep_unpaid=True))
    assert {r.shopify_order_id for r in gifts.collect()} == {"paid", "open"}


def test_the_cursor_reads_four_columns_of_the_orders(spark, sf_tiny):
    plan = store_orders.high_water(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "processedAt" in plan and "lineItems" not in plan.split("Relation")[0]
