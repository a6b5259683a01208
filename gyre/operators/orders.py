"""Store orders: current versions, the gift gate, gift lines, tips and gift rows.

Landed order documents arrive more than once (byte-equal copies and later
copies with a new status). Every order-level rule runs on the *current*
version of an order: the row with the latest ``landed_at`` (ties: the
smaller status, nulls first). That reduction is the only shuffle of the gift
path; everything after it works inside one order row (higher-order array
functions over ``lineItems``) and is exploded once at the end, so the plan
stays a single exchange on the order id however many rules are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gyre.functions import (
    clean,
    email_local_part,
    join_names,
    lenient_decimal,
    parse_instant,
    strip_ws,
    utc_date,
)
from gyre.functions.dates import ISO_TIMESTAMP
from gyre.functions.numbers import MONEY
from gyre.operators.allow_list import flag_gift_lines

# Statuses that mean the money was collected.
COLLECTED_STATUSES = ("PAID", "PARTIALLY_PAID")
# Generic tags never attached to gifts (exact, case-sensitive).
TAG_SKIP_LIST = ("Donate", "Contribute", "Campaigns")
# Lower bound of a run when no cursor is stored.
DEFAULT_START = "2020-01-01"


# --------------------------------------------------------------------------
# current versions
# --------------------------------------------------------------------------

def _version_order(status_col: str = "displayFinancialStatus") -> list[Column]:
    return [F.col("landed_at").desc_nulls_last(), F.col(status_col).asc_nulls_first()]


def row_content(orders: DataFrame) -> Column:
    """Hash of all columns, which tells apart rows of one order with equal landing time and status."""
    return F.xxhash64(*[F.col(c) for c in orders.columns])


def current_order_rows(orders: DataFrame, id_col: str = "id", status_col: str = "displayFinancialStatus",
                       content: Column | None = None) -> DataFrame:
    """The current landed row of each order id (all source columns).

    Rows derived from landed ones name their id and status, and bring the ``content`` of the landed row.
    """
    w = Window.partitionBy(id_col).orderBy(
        *_version_order(status_col), row_content(orders) if content is None else content)
    return (orders.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: its current status and the landing history.

    A single aggregation on the id, so every copy of a re-delivered order
    is combined map-side before the shuffle: the current row is a ``min_by``
    on (latest landed_at, smallest status, smallest processedAt, nulls
    first), a status change is two distinct non-null statuses (min != max),
    and the only distinct count (landed_at values) is planned by Spark as a
    two-step aggregation on (id, landed_at), so even an order landed a huge
    number of times never gathers its rows in one task.
    """
    status, processed = F.col("displayFinancialStatus"), F.col("processedAt")
    ordering = F.struct((-F.unix_micros("landed_at")).alias("l"),
                        status.isNotNull().alias("s0"), status.alias("s"),
                        processed.isNotNull().alias("p0"), processed.alias("p"))
    current = F.struct(status.alias("status"), processed.alias("processed_at"))
    return (orders.groupBy("id")
            .agg(F.min_by(current, ordering).alias("cur"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("landed_at").alias("n_versions"),
                 (F.min(status) != F.max(status)).alias("_changed"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("landed_at"))
            .select(F.col("id").alias("order_id"), "cur.status", "cur.processed_at",
                    "first_landed_at", "landed_at", "n_rows", "n_versions",
                    F.coalesce(F.col("_changed"), F.lit(False)).alias("status_changed")))


# --------------------------------------------------------------------------
# order header with positioned lines and gift flags
# --------------------------------------------------------------------------

def order_header(rows: DataFrame, gift_products: DataFrame, keep_test: bool = False, keep_unpaid: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """Typed order header; ``lines`` keeps every line as (pos, node, is_gift, recurring).

    Adds per-order derived columns computed inside the row: gift line count,
    first gift position, tip line (first product-less line named 'tip…') and
    ``reason``, the outcome of the gift gate. ``keep_test`` and ``keep_unpaid``
    let test orders and orders that aren't paid through the gate. ``keep`` adds source columns.
    """
    lines = F.transform(F.coalesce(F.col("lineItems.edges"), F.array()),
                        lambda e, i: F.struct(i.cast("bigint").alias("pos"), e["node"].alias("node")))
    base = rows.select(
        F.col("id").alias("order_id"),
        F.col("name").alias("order_name"),
        F.col("processedAt").alias("processed_at"),
        F.col("createdAt").alias("created_at"),
        F.col("displayFinancialStatus").alias("status"),
        F.coalesce(F.col("test"), F.lit(False)).alias("is_test"),
        F.col("tags").alias("order_tags"),
        F.col("email").alias("order_email"),
        F.col("currencyCode").alias("currency_code"),
        F.col("presentmentCurrencyCode").alias("presentment_currency_code"),
        F.col("customer"),
        F.col("totalPriceSet"),
        F.col("landed_at"),
        lines.alias("lines"),
        *(keep or []),
    )
    flagged = flag_gift_lines(base, gift_products)
    gifts = F.filter(F.col("lines"), lambda x: x["is_gift"])
    tips = F.filter(F.col("lines"), is_tip_line)
    return (flagged
            .withColumn("n_gift_lines", F.size(gifts).cast("bigint"))
            .withColumn("first_gift_pos", F.array_min(F.transform(gifts, lambda x: x["pos"])))
            .withColumn("n_tip_lines", F.size(tips).cast("bigint"))
            .withColumn("tip", F.try_element_at(tips, F.lit(1)))
            .withColumn("reason", gate_reason(keep_test, keep_unpaid)))


def is_tip_line(line: Column) -> Column:
    """Product-less line whose name, trimmed and lower-cased, starts with 'tip'."""
    name = F.lower(strip_ws(F.coalesce(line["node"]["name"], F.lit(""))))
    return line["node"]["product"].isNull() & name.startswith("tip")


def current_headers(orders: DataFrame, gift_products: DataFrame, keep_test: bool = False, keep_unpaid: bool = False,
                    for_gifts: dict[str, Column] | None = None) -> DataFrame:
    """Headers of current orders.

    ``for_gifts`` is for readers of kept orders' gifts: it adds the given
    columns, and ``lines`` has gift lines only. Gate and columns are then worked
    out in each landed row, before rows are shuffled to find the current ones.
    A row that doesn't pass may still be its order's current one, so it takes
    part, but without its documents.
    """
    if for_gifts is None:
        return order_header(current_order_rows(orders), gift_products, keep_test, keep_unpaid)
    headers = order_header(orders.withColumn("_content", row_content(orders)), gift_products, keep_test, keep_unpaid, keep=["_content"])
    kept = F.col("reason") == "kept"
    documents = {c: F.col(c) for c in ("customer", "tip", "totalPriceSet", "order_tags")} | for_gifts | {
        "lines": F.filter("lines", lambda x: x["is_gift"])}
    light = headers.withColumns({name: F.when(kept, value) for name, value in documents.items()})
    return current_order_rows(light, "order_id", "status", F.col("_content")).drop("_content")


def is_collected(status: Column) -> Column:
    """Status, trimmed and upper-cased, is PAID or PARTIALLY_PAID (null is not)."""
    return F.coalesce(F.upper(strip_ws(status)).isin(*COLLECTED_STATUSES), F.lit(False))


def gate_reason(keep_test: bool, keep_unpaid: bool) -> Column:
    return (F.when(F.col("is_test") & F.lit(not keep_test), F.lit("test"))
            .when(~is_collected(F.col("status")) & F.lit(not keep_unpaid), F.lit("unpaid"))
            .when(F.col("n_gift_lines") == 0, F.lit("not_gift"))
            .otherwise(F.lit("kept")))


def with_gate(h: DataFrame) -> DataFrame:
    return h.withColumn("kept", F.col("reason") == "kept")


def order_gate(headers: DataFrame) -> DataFrame:
    return with_gate(headers).select("order_id", "kept", "reason", "n_gift_lines")


def kept_headers(headers: DataFrame) -> DataFrame:
    return with_gate(headers).where(F.col("kept"))


def in_run_window(h: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Orders a run reads: processedAt present and, as text, not below the start."""
    return h.where(F.col("processed_at").isNotNull() & (F.col("processed_at") >= F.lit(start)))


# --------------------------------------------------------------------------
# money and line columns
# --------------------------------------------------------------------------

def _money_side(line_node: Column, side: str) -> tuple[Column, Column]:
    money = line_node["discountedTotalSet"][side]
    return lenient_decimal(money["amount"]), F.nullif(F.upper(money["currencyCode"]), F.lit(""))


def line_money(node: Column) -> dict[str, Column]:
    shop_amt, shop_cur = _money_side(node, "shopMoney")
    pres_amt, pres_cur = _money_side(node, "presentmentMoney")
    return {
        "amount": shop_amt,
        "currency": F.coalesce(shop_cur, F.upper(F.col("currency_code")), F.lit("")),
        "amount_presentment": pres_amt,
        "currency_presentment": F.coalesce(pres_cur, F.upper(F.col("presentment_currency_code")),
                                           F.lit("")),
    }


def gift_lines(headers: DataFrame) -> DataFrame:
    """Allow-listed lines of the given orders (no order filter)."""
    return (headers
            .select("order_id", F.explode(F.filter("lines", lambda x: x["is_gift"])).alias("l"))
            .select("order_id",
                    F.col("l.node.id").alias("line_id"),
                    F.col("l.pos").alias("line_pos"),
                    F.col("l.node.product.id").alias("product_id"),
                    F.col("l.recurring").alias("recurring")))


def tip_lines(headers: DataFrame) -> DataFrame:
    tip = F.col("tip")
    amt, _ = _money_side(tip["node"], "shopMoney")
    pamt, _ = _money_side(tip["node"], "presentmentMoney")
    return (headers.where(F.col("n_tip_lines") > 0)
            .select("order_id",
                    tip["node"]["id"].alias("tip_line_id"),
                    tip["pos"].alias("tip_pos"),
                    amt.alias("tip_amount"),
                    pamt.alias("tip_amount_presentment"),
                    "n_tip_lines"))


GIFT_FACT_COLUMNS = [
    "shopify_order_id", "shopify_line_item_id", "shopify_order_name", "line_pos",
    "donor_customer_id", "donation_date", "amount", "currency", "amount_presentment",
    "currency_presentment", "donation_type", "campaign", "tier", "includes_tip",
    "financial_status",
]


def gift_rows(headers: DataFrame, tip_mode: str = "fold", keep: list[str] | None = None) -> DataFrame:
    """One row per gift line of the given (already gated) orders.

    ``tip_mode``: 'fold' adds the order's tip to its first gift line; 'ignore'
    leaves it out; 'separate' emits the tip as its own gift row.
    """
    if tip_mode not in ("fold", "ignore", "separate"):
        raise ValueError(f"unknown tip mode {tip_mode!r}")
    extra = keep or []
    exploded = headers.select(
        "*", F.explode(F.filter("lines", lambda x: x["is_gift"])).alias("l"))
    node = F.col("l.node")
    money = line_money(node)
    tip_money = line_money(F.col("tip.node"))
    has_tip = F.col("n_tip_lines") > 0
    fold = (F.lit(tip_mode == "fold") & has_tip & (F.col("l.pos") == F.col("first_gift_pos")))
    recurring = (F.coalesce(F.col("l.recurring"), F.lit(False))
                 | F.lower(F.coalesce(node["name"], F.lit(""))).contains("recurring"))
    gifts = exploded.select(
        F.col("order_id").alias("shopify_order_id"),
        node["id"].alias("shopify_line_item_id"),
        F.col("order_name").alias("shopify_order_name"),
        F.col("l.pos").alias("line_pos"),
        F.coalesce(F.col("customer.id"), F.lit("")).alias("donor_customer_id"),
        utc_date(F.col("processed_at")).alias("donation_date"),
        F.when(fold, money["amount"] + tip_money["amount"]).otherwise(money["amount"])
        .cast(MONEY).alias("amount"),
        money["currency"].alias("currency"),
        F.when(fold, money["amount_presentment"] + tip_money["amount_presentment"])
        .otherwise(money["amount_presentment"]).cast(MONEY).alias("amount_presentment"),
        money["currency_presentment"].alias("currency_presentment"),
        F.when(recurring, F.lit("Recurring")).otherwise(F.lit("One-time")).alias("donation_type"),
        F.coalesce(node["product"]["title"], F.lit("")).alias("campaign"),
        node["variant"]["title"].alias("tier"),
        fold.alias("includes_tip"),
        F.coalesce(F.col("status"), F.lit("")).alias("financial_status"),
        *[F.col(c) for c in extra],
    )
    if tip_mode != "separate":
        return gifts
    tips = headers.where(has_tip).select(
        F.col("order_id").alias("shopify_order_id"),
        F.col("tip.node.id").alias("shopify_line_item_id"),
        F.col("order_name").alias("shopify_order_name"),
        F.col("tip.pos").alias("line_pos"),
        F.coalesce(F.col("customer.id"), F.lit("")).alias("donor_customer_id"),
        utc_date(F.col("processed_at")).alias("donation_date"),
        tip_money["amount"].cast(MONEY).alias("amount"),
        tip_money["currency"].alias("currency"),
        tip_money["amount_presentment"].cast(MONEY).alias("amount_presentment"),
        tip_money["currency_presentment"].alias("currency_presentment"),
        F.lit("One-time").alias("donation_type"),
        F.lit("Tip").alias("campaign"),
        F.lit(None).cast("string").alias("tier"),
        F.lit(True).alias("includes_tip"),
        F.coalesce(F.col("status"), F.lit("")).alias("financial_status"),
        *[F.col(c) for c in extra],
    )
    return gifts.unionByName(tips)


def gift_fact(headers: DataFrame, tip_mode: str = "fold") -> DataFrame:
    """Gift rows of kept orders (tip folded into the first gift line by default)."""
    return gift_rows(kept_headers(headers), tip_mode)


def gift_tags(headers: DataFrame, skip: tuple[str, ...] = TAG_SKIP_LIST, keep: list[str] | None = None) -> DataFrame:
    """(gift, tag) rows: product tags then order tags, first occurrence kept, skip-list dropped."""
    extra = keep or []
    kept = kept_headers(headers)
    tags = F.array_distinct(F.concat(F.coalesce(F.col("l.node.product.tags"), F.array()),
                                     F.coalesce(F.col("order_tags"), F.array())))
    return (kept
            .select("order_id", "order_tags", *extra,
                    F.explode(F.filter("lines", lambda x: x["is_gift"])).alias("l"))
            .select(F.col("order_id").alias("shopify_order_id"),
                    F.col("l.node.id").alias("shopify_line_item_id"),
                    F.posexplode(tags).alias("tag_pos", "tag"), *extra)
            .where(F.col("tag").isNotNull() & (F.col("tag") != "") & ~F.col("tag").isin(*skip))
            .select("shopify_order_id", "shopify_line_item_id", "tag",
                    F.col("tag_pos").cast("bigint").alias("tag_pos"), *extra))


LABEL_SEPARATOR = " · "


def label() -> Column:
    raw = F.concat(F.coalesce(F.col("shopify_order_name"), F.lit("")), F.lit(LABEL_SEPARATOR),
                   F.coalesce(F.col("campaign"), F.lit("")))
    return F.btrim(raw, F.lit(" ·"))


def gift_label(gifts: DataFrame) -> DataFrame:
    """Display label 'order · campaign' with spaces and middle dots stripped at both ends."""
    return gifts.select("shopify_order_id", "shopify_line_item_id", label().alias("label"))


def currency_mismatch(headers: DataFrame) -> DataFrame:
    """Folded tips whose currency differs from the gift line they were added to."""
    tip_money = line_money(F.col("tip.node"))
    kept = (kept_headers(headers).where(F.col("n_tip_lines") > 0)
            .withColumn("_tip_shop", tip_money["currency"])
            .withColumn("_tip_pres", tip_money["currency_presentment"]))
    gifts = gift_rows(kept, "fold", keep=["_tip_shop", "_tip_pres"]).where(F.col("includes_tip"))
    sides = F.array(
        F.struct(F.lit("shop").alias("side"), F.col("currency").alias("gift_currency"),
                 F.col("_tip_shop").alias("tip_currency")),
        F.struct(F.lit("presentment").alias("side"),
                 F.col("currency_presentment").alias("gift_currency"),
                 F.col("_tip_pres").alias("tip_currency")))
    return (gifts.select("shopify_order_id", "shopify_line_item_id", F.explode(sides).alias("s"))
            .where(~F.col("s.gift_currency").eqNullSafe(F.col("s.tip_currency")))
            .select("shopify_order_id", "shopify_line_item_id", "s.side", "s.gift_currency",
                    "s.tip_currency"))


# --------------------------------------------------------------------------
# backfill view of lines
# --------------------------------------------------------------------------

def order_currency() -> Column:
    return F.coalesce(F.nullif(F.col("totalPriceSet.shopMoney.currencyCode"), F.lit("")),
                      F.nullif(F.col("currency_code"), F.lit("")), F.lit("CAD"))


def order_lines(headers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed (header, line) rows with unit rate, as the sales-order backfill reads them.

    ``keep`` carries further header columns onto every line row.
    """
    q = F.col("l.node.quantity")
    quantity = F.when(q.isNull() | (q == 0), F.lit(1)).otherwise(q).cast(MONEY)
    total = lenient_decimal(F.col("l.node.discountedTotalSet.shopMoney.amount"))
    return (headers.select("*", F.explode("lines").alias("l"))
            .select(*(keep or []), "order_id",
                    F.col("l.pos").alias("line_pos"),
                    F.col("l.node.id").alias("line_id"),
                    F.coalesce(F.col("l.node.product.id"), F.lit("")).alias("product_id"),
                    F.col("l.node.variant.id").alias("variant_id"),
                    quantity.alias("quantity"),
                    total.alias("line_total"),
                    F.round(total / quantity, 6).cast("decimal(38,6)").alias("rate"),
                    order_currency().alias("currency"),
                    F.col("l.is_gift").alias("is_gift"),
                    F.coalesce(F.col("processed_at"), F.col("created_at")).alias("processed_at"),
                    F.col("is_test").alias("test")))


# --------------------------------------------------------------------------
# donors
# --------------------------------------------------------------------------

def donor_columns() -> dict[str, Column]:
    cust = F.col("customer")
    addr = cust["defaultAddress"]
    first = clean(cust["firstName"])
    last = clean(cust["lastName"])
    email = F.lower(clean(F.coalesce(F.nullif(cust["email"], F.lit("")), F.col("order_email"))))
    cust_id = F.coalesce(cust["id"], F.lit(""))
    company = clean(addr["company"])
    return {
        "customer_id": cust_id,
        "first_name": first,
        "last_name": last,
        "email": email,
        "phone": clean(cust["phone"]),
        "address1": clean(addr["address1"]),
        "city": clean(addr["city"]),
        "province": clean(F.coalesce(F.nullif(addr["provinceCode"], F.lit("")), addr["province"])),
        "country": clean(addr["country"]),
        "postal_code": clean(addr["zip"]),
        "company": company,
        "donor_type": F.when(company.isNotNull(), F.lit("Organization"))
        .otherwise(F.lit("Individual")),
        "donor_name": F.coalesce(join_names(first, last), email_local_part(email),
                                 F.nullif(cust_id, F.lit("")), F.lit("Unknown Donor")),
    }


def donor_fields(headers: DataFrame) -> DataFrame:
    cols = donor_columns()
    return headers.select("order_id", *[c.alias(n) for n, c in cols.items()])


def donor_key_col(first_name: Column, last_name: Column, email: Column, phone: Column,
                  customer_id: Column, donor_name: Column) -> Column:
    """Identity key: e-mail, else name and phone, else customer id, else display name."""
    name = F.lower(F.trim(F.concat_ws(" ", first_name, last_name)))
    phone = F.trim(phone)
    return (F.when(email.isNotNull(), F.concat(F.lit("email:"), F.lower(email)))
            .when((name != "") | phone.isNotNull(),
                  F.concat(F.lit("name:"), name,
                           F.when(phone.isNotNull(), F.concat(F.lit("|"), phone)).otherwise(F.lit(""))))
            .when(customer_id != "", F.concat(F.lit("cust:"), customer_id))
            .otherwise(F.concat(F.lit("name:"), donor_name)))


def donor_key(donors: DataFrame) -> DataFrame:
    """Identity key of the donor of each order (see :func:`donor_key_col`)."""
    key = donor_key_col(*[F.col(c) for c in ("first_name", "last_name", "email", "phone",
                                             "customer_id", "donor_name")])
    return donors.select("order_id", key.alias("donor_key"))


def donor_totals(headers: DataFrame) -> DataFrame:
    """Gift totals per donor identity and currency: gifts, orders, amount, first and last date.

    The donor key is computed inside each kept order row and carried onto its
    gift rows, so the report is one aggregation over the exploded gifts (the
    walk-in account and shared e-mails are combined map-side; the distinct
    order count is a two-step aggregation on (key, currency, order)).
    """
    d = donor_columns()
    key = donor_key_col(d["first_name"], d["last_name"], d["email"], d["phone"],
                        d["customer_id"], d["donor_name"])
    kept = kept_headers(headers).withColumn("donor_key", key)
    gifts = gift_rows(kept, "fold", keep=["donor_key"])
    return (gifts.groupBy("donor_key", "currency")
            .agg(F.count(F.lit(1)).alias("n_gifts"),
                 F.count_distinct("shopify_order_id").alias("n_orders"),
                 F.sum("amount").cast("decimal(38,6)").alias("amount"),
                 F.min(F.nullif("donation_date", F.lit(""))).alias("first_date"),
                 F.max(F.nullif("donation_date", F.lit(""))).alias("last_date")))


def instant_or_oldest(col: Column) -> Column:
    return F.coalesce(parse_instant(col), F.lit("0001-01-01 00:00:00").cast("timestamp"))


def contacts_newest(headers: DataFrame) -> DataFrame:
    """One contact per store customer (from its newest kept order) and one per guest order.

    A single aggregation on the contact key: the store customer id, or a
    per-order key for guests. It runs partial (map-side) first, so the
    walk-in account that holds a large share of orders is combined before
    the shuffle instead of landing whole on one task, and guest rows, each
    with its own key, spread evenly.
    """
    kept = kept_headers(headers)
    donors = kept.select("order_id", "processed_at",
                         *[c.alias(n) for n, c in donor_columns().items()
                           if n in ("customer_id", "donor_name", "email", "donor_type")])
    key = F.when(F.col("customer_id") != "", F.col("customer_id")).otherwise(
        F.concat(F.lit("guest:"), F.col("order_id")))
    ordering = F.struct(instant_or_oldest(F.col("processed_at")).alias("t"),
                        F.col("order_id").alias("o"))
    picked = F.struct("order_id", "donor_name", "email", "donor_type")
    return (donors.groupBy(key.alias("contact_key"))
            .agg(F.max_by(picked, ordering).alias("p"), F.count(F.lit(1)).alias("n_orders"))
            .select("contact_key",
                    F.col("p.order_id").alias("source_order_id"),
                    F.col("p.donor_name").alias("donor_name"),
                    F.col("p.email").alias("email"),
                    F.col("p.donor_type").alias("donor_type"),
                    "n_orders"))


def guest_contacts_by_email(headers: DataFrame) -> DataFrame:
    """Optional guest rule: guest orders sharing an e-mail share one contact."""
    kept = kept_headers(headers)
    cols = donor_columns()
    guests = (kept.select("order_id", "processed_at", cols["customer_id"].alias("customer_id"),
                          cols["email"].alias("email"))
              .where(F.col("customer_id") == ""))
    # Earliest instant first; orders without a readable instant come last.
    first = F.struct(F.coalesce(parse_instant(F.col("processed_at")),
                                F.lit("9999-12-31 23:59:59").cast("timestamp")).alias("t"),
                     F.col("order_id").alias("o"))
    # One aggregation: orders with an e-mail group on it, the others each on their own order.
    key = F.when(F.col("email").isNotNull(), F.concat(F.lit("email:"), F.col("email"))).otherwise(
        F.concat(F.lit("order:"), F.col("order_id")))
    return (guests.groupBy(key.alias("_key"))
            .agg(F.max("email").alias("email"),
                 F.min_by("order_id", first).alias("first_order_id"),
                 F.count(F.lit(1)).alias("n_orders"))
            .drop("_key"))


# --------------------------------------------------------------------------
# cursors and windows
# --------------------------------------------------------------------------

def high_water(orders_current: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Cursor a run stores: the largest processedAt *text* among the orders it read.

    ``orders_current`` needs ``processed_at`` only: :func:`current_orders` or headers.
    """
    read = in_run_window(orders_current, start)
    return read.agg(F.max("processed_at").alias("cursor"), F.count(F.lit(1)).alias("n_read"))


def incremental_window(orders_current: DataFrame, since: str) -> DataFrame:
    """Current orders with processedAt instant at or after ``since`` (inclusive)."""
    ts = parse_instant(F.col("processed_at"))
    return (orders_current.where(ts >= parse_instant(F.lit(since)))
            .select("order_id", "processed_at"))


def order_dates(orders_current: DataFrame) -> DataFrame:
    p = F.col("processed_at")
    first = F.coalesce(F.substring(p, 1, 10), F.lit(""))
    return orders_current.select("order_id", "processed_at", utc_date(p).alias("utc_date"),
                                 first.alias("first10"), (utc_date(p) != first).alias("differs"))


def newest_orders(orders_current: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recent orders by processedAt instant (ties: larger id)."""
    ts = parse_instant(F.col("processed_at"))
    top = (orders_current.where(ts.isNotNull())
           .withColumn("_ts", ts)
           .orderBy(F.col("_ts").desc(), F.col("order_id").desc())
           .limit(n))
    w = Window.orderBy(F.col("_ts").desc(), F.col("order_id").desc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "order_id",
                      "processed_at")


# --------------------------------------------------------------------------
# quarantine
# --------------------------------------------------------------------------

def order_quarantine(orders: DataFrame) -> DataFrame:
    """(row, reason) for landed rows whose fields cannot be typed; good rows go on."""
    edges = F.coalesce(F.col("lineItems.edges"), F.array())
    bad_line = F.filter(edges, lambda e: e["node"]["discountedTotalSet"]["shopMoney"].isNull()
                        | e["node"]["discountedTotalSet"]["shopMoney"]["amount"].try_cast(MONEY).isNull())
    p = F.col("processedAt")
    reasons = F.array(
        F.when(p.isNull(), F.struct(F.lit("no_processed_at").alias("reason"),
                                    F.lit(0).cast("bigint").alias("n_lines"))),
        F.when(p.isNotNull() & parse_instant(p).isNull(),
               F.struct(F.lit("bad_timestamp").alias("reason"),
                        F.lit(0).cast("bigint").alias("n_lines"))),
        F.when(F.size(bad_line) > 0, F.struct(F.lit("bad_amount").alias("reason"),
                                              F.size(bad_line).cast("bigint").alias("n_lines"))),
        F.when(F.col("displayFinancialStatus").isNull(),
               F.struct(F.lit("no_status").alias("reason"),
                        F.lit(0).cast("bigint").alias("n_lines"))),
    )
    return (orders.select(F.col("id").alias("order_id"), "landed_at",
                          F.explode(F.array_compact(reasons)).alias("r"))
            .select("order_id", "landed_at", "r.reason", "r.n_lines"))


