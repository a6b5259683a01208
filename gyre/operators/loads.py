"""Gift load against the ERP snapshot: contacts, new gift keys, counters.

All matching is set-based: existing gifts are a ``left_anti`` join on the two
key columns, contacts a join on the store customer id. Guest orders carry a
blank customer id and are split off before any join on it, and per-customer
choices (first order of a customer) are aggregated per customer and joined
back on the order id, so the walk-in account that owns a large share of
orders never becomes one oversized shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gyre.functions import clean, parse_instant, strip_ws
from gyre.operators import orders as O
from gyre.operators.counters import tally

GIFT_SOURCE = "Shopify"
MEMBER_SOURCE = "Patreon"
NEW_CONTACT_PREFIX = "CONTACT-"


def gift_keys(erp_donations: DataFrame) -> DataFrame:
    """Distinct (order id, line id) pairs already loaded; null order ids match nothing."""
    return (erp_donations.where(F.col("shopify_order_id").isNotNull())
            .select(F.col("shopify_order_id").alias("_o"), F.col("shopify_line_item_id").alias("_l"))
            .distinct())


def without_loaded(gifts: DataFrame, erp_donations: DataFrame) -> DataFrame:
    """Gift rows whose (order, line) pair is not yet in the donations table (two exact columns)."""
    keys = gift_keys(erp_donations)
    cond = (gifts.shopify_order_id == keys._o) & (gifts.shopify_line_item_id == keys._l)
    return gifts.join(keys, cond, "left_anti")


def new_contact_name(key: Column) -> Column:
    """Deterministic name of a contact created by a load (same key, same name on rerun)."""
    return F.concat(F.lit(NEW_CONTACT_PREFIX), F.upper(F.substring(F.sha2(key, 256), 1, 16)))


def contact_key(customer_id: Column, order_id: Column) -> Column:
    """Key that an order's contact is written under: the store customer id, or one of its own for a guest order.

    Guests have a blank customer id; joining on that would send every guest
    row to one shuffle partition, while these keys spread evenly.
    """
    return F.when(customer_id != "", customer_id).otherwise(F.concat(F.lit("guest:"), order_id))


def contact_by_key(erp_contacts: DataFrame) -> DataFrame:
    """Smallest contact name per contact key; contacts without one match nothing."""
    return (erp_contacts.where(F.col("shopify_customer_id") != "")
            .groupBy(F.col("shopify_customer_id").alias("_cid"))
            .agg(F.min("name").alias("existing_contact")))


def _earliest(ts_col: str = "processed_at") -> Column:
    return F.struct(F.coalesce(parse_instant(F.col(ts_col)),
                               F.lit("9999-12-31 23:59:59").cast("timestamp")).alias("t"),
                    F.col("order_id").alias("o"))


def first_order_per_customer(orders: DataFrame) -> DataFrame:
    """Order id of each store customer's first order (earliest instant, ties smaller id)."""
    return (orders.where(F.col("customer_id") != "")
            .groupBy("customer_id").agg(F.min_by("order_id", _earliest()).alias("_first")))


def contact_resolution(headers: DataFrame, erp_contacts: DataFrame) -> DataFrame:
    """Existing contact or the kind of new contact needed, per kept order."""
    kept = O.kept_headers(headers).select(
        "order_id", "processed_at", F.coalesce(F.col("customer.id"), F.lit("")).alias("customer_id"))
    return _resolve(kept, erp_contacts).select("order_id", "customer_id", "existing_contact", "action")


def _resolve(kept: DataFrame, erp_contacts: DataFrame) -> DataFrame:
    contacts = contact_by_key(erp_contacts)
    firsts = first_order_per_customer(kept).select(F.col("_first").alias("order_id"),
                                                   F.lit(True).alias("_is_first"))
    key = contact_key(F.col("customer_id"), F.col("order_id"))
    return (kept.join(contacts, key == F.col("_cid"), "left")
            .join(firsts, "order_id", "left")
            .withColumn("action", F.when(F.col("existing_contact").isNotNull(), F.lit("reused"))
                        .when((F.col("customer_id") == "") | F.col("_is_first"), F.lit("created"))
                        .otherwise(F.lit("reused_new")))
            .drop("_cid", "_is_first"))


GIFT_SYNC_COLUMNS = [
    "shopify_order_id", "shopify_line_item_id", "shopify_order_name", "donor_customer_id", "contact",
    "contact_is_new", "donor_email", "donation_date", "amount", "currency", "amount_presentment",
    "currency_presentment", "donation_type", "campaign", "tier", "includes_tip", "financial_status",
    "source",
]


def donor_email() -> Column:
    return F.lower(F.coalesce(clean(F.col("customer.email")), clean(F.col("order_email"))))


def run_headers(headers: DataFrame, start: str = O.DEFAULT_START) -> DataFrame:
    return O.in_run_window(headers, start)


def gift_sync_plan(headers: DataFrame, erp_contacts: DataFrame, erp_donations: DataFrame,
                   start: str = O.DEFAULT_START, keep: list[str] | None = None) -> DataFrame:
    """New gift rows of a run, each linked to an existing or a new contact; ``keep`` adds header columns."""
    extra = keep or []
    kept = O.kept_headers(run_headers(headers, start)).withColumn("donor_email", donor_email())
    gifts = O.gift_rows(kept, "fold", keep=["donor_email", *extra])
    new = without_loaded(gifts, erp_donations)
    contacts = contact_by_key(erp_contacts)
    key = contact_key(F.col("donor_customer_id"), F.col("shopify_order_id"))
    both = new.join(contacts, key == F.col("_cid"), "left").drop("_cid")
    return (both
            .withColumn("contact_is_new", F.col("existing_contact").isNull())
            .withColumn("contact", F.coalesce(F.col("existing_contact"), new_contact_name(key)))
            .withColumn("source", F.lit(GIFT_SOURCE))
            .select(*GIFT_SYNC_COLUMNS, *extra))


# Columns of a gift in the ERP, as the runs write them.
GIFT_COLUMNS = ["shopify_order_id", "shopify_line_item_id", "shopify_order_name", "contact", "donor_name", "source", "donor_email",
                "donation_date", "amount", "currency", "amount_presentment", "currency_presentment", "donation_type", "campaign",
                "tier", "includes_tip", "financial_status"]


def gift_rows_of(plan: DataFrame) -> DataFrame:
    """Whole gift rows from the plan of a store or membership run, one for each gift key.

    Membership plans lack the columns that only orders fill. A gift's donor
    name is its label: order and campaign.
    """
    key = GIFT_COLUMNS[:2]
    full = plan
    for name, value in {"amount_presentment": F.col("amount"), "currency_presentment": F.col("currency"), "donation_type": F.lit("Recurring"),
                        "tier": F.lit(""), "includes_tip": F.lit(False)}.items():
        full = full if name in plan.columns else full.withColumn(name, value)
    full = full.withColumn("donor_name", O.label()).fillna("", ["donor_email", "tier"])
    return full.groupBy(*key).agg(F.min(F.struct(*GIFT_COLUMNS[2:])).alias("gift")).select(*key, "gift.*")


def donation_rows(gifts: DataFrame) -> DataFrame:
    """Rows of the ERP's gift table; a gift has the same name whenever it is written."""
    name = F.concat(F.lit("GIFT-"), F.upper(F.substring(F.sha2(F.concat_ws("\u0000", *GIFT_COLUMNS[:2]), 256), 1, 16)))
    kinds = {"amount": "double", "amount_presentment": "double", "includes_tip": "int"}
    return gifts.select(name.alias("name"), *[F.col(c).cast(kinds[c]).alias(c) if c in kinds else F.col(c) for c in GIFT_COLUMNS],
                        F.current_timestamp().alias("modified"))


def tag_rows(planned: DataFrame) -> DataFrame:
    """Rows of the ERP's table of gift tags, from :func:`gift_tag_upsert`; tags of gifts yet to be written are left out."""
    name = F.concat(F.lit("TAG-"), F.upper(F.substring(F.sha2(F.concat_ws("\u0000", "donation", "tag"), 256), 1, 16)))
    return planned.where(F.col("donation").isNotNull()).select(name.alias("name"), "donation", "tag", F.current_timestamp().alias("creation"))


SCHEDULED_COLUMNS = ["shopify_order_id", "shopify_line_item_id", "label", "donor_email", "donation_date", "amount",
                     "currency", "donation_type", "campaign", "includes_tip", "financial_status", "passed"]


def scheduled_gifts(earlier: DataFrame, headers: DataFrame, erp_contacts: DataFrame,
                    erp_donations: DataFrame) -> DataFrame:
    """Gifts that a run writes after an earlier one, which saw the orders ``earlier``.

    ``passed`` marks gifts of orders processed before the cursor that the
    earlier run stored: paid or landed too late for it.
    """
    written = gift_sync_plan(earlier, erp_contacts, erp_donations)
    cursor = O.high_water(earlier).select("cursor").scalar()
    gifts = gift_sync_plan(headers, erp_contacts, erp_donations, keep=["processed_at"])
    return (without_loaded(gifts, written).withColumn("label", O.label())
            .withColumn("passed", F.coalesce(F.col("processed_at") < cursor, F.lit(False))).select(*SCHEDULED_COLUMNS))


def gift_tag_upsert(headers: DataFrame, erp_donations: DataFrame, erp_gift_tags: DataFrame,
                    start: str = O.DEFAULT_START) -> DataFrame:
    """Tags still to attach, per loaded gift row; ``donation`` is null for gifts that a run has yet to write.

    A gift that is neither loaded nor within reach of a run gives no row.
    """
    key = ["shopify_order_id", "shopify_line_item_id"]
    loaded = erp_donations.where(F.col("shopify_order_id").isNotNull()).select(*key, F.col("name").alias("donation"))
    wanted = (O.gift_tags(headers, keep=["processed_at"]).select(*key, "tag", "processed_at").distinct()
              .join(loaded, key, "left").where(F.col("donation").isNotNull() | (F.col("processed_at") >= start)))
    attached = erp_gift_tags.select(F.col("donation").alias("_donation"), F.col("tag").alias("_tag"))
    # Gifts not written yet match nothing; their order's id keeps them from meeting in one task.
    name = F.coalesce(F.col("donation"), F.concat(F.lit("\u0000"), F.col("shopify_order_id")))
    return (wanted.join(attached, (name == F.col("_donation")) & (F.col("tag") == F.col("_tag")), "left_anti")
            .select(*key, "donation", "tag"))


CONTACT_FIELDS = ["first_name", "last_name", "email", "phone", "donor_type", "donor_name"]


def _without_contact(found: DataFrame, erp_contacts: DataFrame, source: str) -> DataFrame:
    new = found.join(contact_by_key(erp_contacts), F.col("contact_key") == F.col("_cid"), "left_anti")
    names = [F.coalesce(c, F.lit("")).alias(c) for c in CONTACT_FIELDS[:2]]
    return new.select("contact_key", F.lit(source).alias("source"), *names, *CONTACT_FIELDS[2:])


def new_store_contacts(headers: DataFrame, erp_contacts: DataFrame, start: str = O.DEFAULT_START) -> DataFrame:
    """Contacts to create: one per store customer and guest order without one.

    Every kept order counts, whether or not its gifts are loaded already. A
    customer's fields come from the newest order (ties: larger order id).
    """
    donors = O.donor_columns()
    kept = O.kept_headers(run_headers(headers, start)).select(
        "order_id", "processed_at", contact_key(donors["customer_id"], F.col("order_id")).alias("contact_key"),
        *[donors[c].alias(c) for c in CONTACT_FIELDS])
    newest = F.struct(O.instant_or_oldest(F.col("processed_at")).alias("t"), F.col("order_id").alias("o"))
    found = kept.groupBy("contact_key").agg(F.max_by(F.struct(*CONTACT_FIELDS), newest).alias("d"))
    return _without_contact(found.select("contact_key", "d.*"), erp_contacts, GIFT_SOURCE)


def new_member_contacts(member_contacts: DataFrame, erp_contacts: DataFrame) -> DataFrame:
    """Contacts to create for members, also for those whose gifts are loaded already."""
    found = member_contacts.withColumn("phone", F.lit(None).cast("string"))
    return _without_contact(found, erp_contacts, MEMBER_SOURCE)


def donor_retention(erp_donations: DataFrame) -> DataFrame:
    """New, retained, returned and lapsed donors of each year between the first and the last gift.

    Gifts shrink to one row per donor and year first, combined map-side; only
    those are compared with the donor's year before. The last steps work on
    one row per year.
    """
    day = F.substring("donation_date", 1, 10)
    dated = F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.year(F.try_to_timestamp(day, F.lit("yyyy-MM-dd"))))
    gifts = erp_donations.where(strip_ws(F.col("contact")) != "").select("contact", dated.cast("long").alias("year"))
    active = gifts.where(F.col("year").isNotNull()).distinct()
    before = F.lag("year").over(Window.partitionBy("contact").orderBy("year"))
    after = F.lead("year").over(Window.partitionBy("contact").orderBy("year"))
    seen = active.select("year", before.alias("before"), after.alias("after"))
    counts = seen.groupBy("year").agg(
        F.count(F.lit(1)).alias("donors"), F.count_if(F.col("before").isNull()).alias("new_donors"),
        F.count_if(F.col("before") == F.col("year") - 1).alias("retained"),
        F.count_if(F.col("after").isNull() | (F.col("after") > F.col("year") + 1)).alias("leaving"))
    years = counts.agg(F.min("year").alias("a"), F.max("year").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("year"))
    by_year = Window.orderBy("year")
    full = years.join(counts, "year", "left").fillna(0)
    earlier = F.lag("donors").over(by_year)
    return full.select(
        "year", "donors", "new_donors", "retained",
        (F.col("donors") - F.col("new_donors") - F.col("retained")).alias("returned"),
        F.coalesce(F.lag("leaving").over(by_year), F.lit(0)).cast("long").alias("lapsed"),
        F.when(earlier > 0, F.col("retained") / earlier).alias("retention_rate"))


def gift_reconciliation(headers: DataFrame, erp_donations: DataFrame) -> DataFrame:
    """Store gifts and their loaded rows side by side, with what is wrong with each.

    All sides are stacked and summed by the gift's two key columns in one
    aggregation. Loaded rows without an order id match no store gift.
    """
    def side(df: DataFrame, order: str, line: str, **values: Column) -> DataFrame:
        kinds = {"shop": "decimal(20,6)", "shop_currency": "string", "fact": "boolean", "listed": "boolean",
                 "loaded": "double", "loaded_currency": "string", "n": "bigint"}
        return df.select(F.col(order).alias("shopify_order_id"), F.col(line).alias("shopify_line_item_id"),
                         *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in kinds.items()])

    key = ["shopify_order_id", "shopify_line_item_id"]
    lines = headers.select("order_id", F.explode(F.filter("lines", lambda x: x["is_gift"])["node"]["id"]).alias("line_id"))
    rows = (side(O.gift_fact(headers), *key, shop=F.col("amount"), shop_currency=F.upper("currency"), fact=F.lit(True))
            .unionByName(side(lines, "order_id", "line_id", listed=F.lit(True)))
            .unionByName(side(erp_donations.where(F.col("source") == GIFT_SOURCE), *key, loaded=F.col("amount"),
                              loaded_currency=F.upper("currency"), n=F.lit(1))))
    alone = F.col("shopify_order_id").isNull() & F.col("n").isNotNull()
    pairs = rows.groupBy(*key, alone.alias("alone")).agg(
        F.sum("shop").cast("decimal(20,6)").alias("shop_amount"), F.max("shop_currency").alias("shop_currency"),
        (F.count("fact") > 0).alias("in_fact"), (F.count("listed") > 0).alias("listed"),
        F.sum("loaded").alias("loaded_amount"), F.max("loaded_currency").alias("loaded_currency"),
        F.count("n").alias("n_loaded")).where((F.col("n_loaded") > 0) | F.col("in_fact"))
    apart = F.abs(F.coalesce(F.col("shop_amount").cast("double"), F.lit(0.0)) - F.coalesce("loaded_amount", F.lit(0.0))) > 0.005
    status = (F.when(F.col("n_loaded") == 0, "missing").when(~F.col("listed"), "unknown")
              .when(~F.col("in_fact"), "not_collected").when(F.col("n_loaded") > 1, "duplicate")
              .when(apart | ~F.col("shop_currency").eqNullSafe(F.col("loaded_currency")), "changed").otherwise("ok"))
    return pairs.select(*key, status.alias("status"), "shop_amount", "loaded_amount", "n_loaded")


def _tags_of(line: Column, skip: tuple[str, ...] = O.TAG_SKIP_LIST) -> Column:
    """Number of tags a gift line gets (the rule of ``gift_tags``), computed inside the row."""
    tags = F.array_distinct(F.concat(F.coalesce(line["node"]["product"]["tags"], F.array()),
                                     F.coalesce(F.col("order_tags"), F.array())))
    return F.size(F.filter(tags, lambda t: t.isNotNull() & (t != "") & ~t.isin(*skip)))


def run_stats(headers: DataFrame, erp_contacts: DataFrame, erp_donations: DataFrame,
              start: str = O.DEFAULT_START) -> DataFrame:
    """Counters of one gift run; the same with or without dry run.

    One pipeline over the current orders, with no branch that would read
    and reduce the orders a second time: gift lines of kept orders are
    exploded (other orders keep one row with no line) and marked existing
    by a left join on the two key columns; rows are then summed per contact
    (a partial aggregation, so the walk-in account collapses map-side; each
    guest order is a contact of its own), joined to the existing contacts,
    and summed once more into the ten counters.
    """
    read = O.with_gate(run_headers(headers, start))
    gifts = F.when(F.col("kept"), F.filter("lines", lambda x: x["is_gift"])).otherwise(F.array())
    rows = read.select(
        "order_id", "reason", "kept",
        contact_key(F.coalesce(F.col("customer.id"), F.lit("")), F.col("order_id")).alias("contact_key"),
        F.posexplode_outer(F.transform(gifts, lambda x: F.struct(
            x["node"]["id"].alias("line_id"), _tags_of(x).alias("n_tags")))).alias("pos", "g"))
    keys = gift_keys(erp_donations).withColumn("_loaded", F.lit(True))
    # Rows without a gift line hash on the order id alone, so they spread too.
    marked = rows.join(keys, (F.col("order_id") == keys._o) & (F.col("g.line_id") == keys._l), "left")
    is_order_row = F.col("pos").isNull() | (F.col("pos") == 0)
    is_gift = F.col("g").isNotNull()
    existing = F.coalesce(F.col("_loaded"), F.lit(False))
    per_contact = marked.groupBy("contact_key").agg(
        F.count(F.when(is_order_row, 1)).alias("seen"),
        F.count(F.when(is_order_row & (F.col("reason") == "test"), 1)).alias("skipped_test"),
        F.count(F.when(is_order_row & (F.col("reason") == "unpaid"), 1)).alias("skipped_unpaid"),
        F.count(F.when(is_order_row & (F.col("reason") == "not_gift"), 1)).alias("skipped_not_gift"),
        F.count(F.when(is_order_row & F.col("kept"), 1)).alias("transformed"),
        F.count(F.when(is_gift & ~existing, 1)).alias("gift_created"),
        F.count(F.when(is_gift & existing, 1)).alias("gift_existing"),
        F.sum(F.when(is_gift & ~existing, F.col("g.n_tags")).otherwise(0)).alias("tags"))
    contacts = contact_by_key(erp_contacts)
    linked = per_contact.join(contacts, F.col("contact_key") == F.col("_cid"), "left")
    created = F.when(F.col("existing_contact").isNull() & (F.col("transformed") > 0), F.lit(1)).otherwise(F.lit(0))
    sums = {
        ("order", "seen"): F.col("seen"),
        ("order", "skipped_test"): F.col("skipped_test"),
        ("order", "skipped_unpaid"): F.col("skipped_unpaid"),
        ("order", "skipped_not_gift"): F.col("skipped_not_gift"),
        ("order", "transformed"): F.col("transformed"),
        ("contact", "created"): created,
        ("contact", "reused"): F.col("transformed") - created,
        ("gift", "created"): F.col("gift_created"),
        ("gift", "skipped_existing"): F.col("gift_existing"),
        ("tag", "applied"): F.col("tags"),
    }
    return tally(linked, sums, ("entity", "action"))


def dedup_gift_keys(all_headers: DataFrame) -> DataFrame:
    """One gift row per (order, line) over every landed copy: latest copy wins.

    One aggregation on the gift key (``min_by`` on latest landing, then the
    smaller status and amount), combined map-side, so a line landed in a
    huge number of copies never gathers them in one task.
    """
    gifts = O.gift_rows(all_headers, "fold", keep=["landed_at"])
    latest = F.coalesce(-F.unix_micros("landed_at"), F.lit(2**63 - 1))
    ordering = F.struct(latest.alias("l"), F.col("financial_status").alias("s"),
                        F.col("amount").alias("a"))
    kept = F.struct("financial_status", "amount")
    return (gifts.groupBy("shopify_order_id", "shopify_line_item_id")
            .agg(F.min_by(kept, ordering).alias("k"), F.count(F.lit(1)).alias("n_copies"))
            .select("shopify_order_id", "shopify_line_item_id", "k.financial_status", "k.amount",
                    "n_copies"))


def lookback_late_paid(orders: DataFrame, headers: DataFrame, erp_donations: DataFrame,
                       cursor: str = "2025-01-01T00:00:00Z", lookback_days: int = 30) -> DataFrame:
    """Orders paid after an earlier run passed them, found in a look-back window."""
    cur_ts = parse_instant(F.lit(cursor))
    kept = O.kept_headers(headers)
    ts = parse_instant(F.col("processed_at"))
    in_window = kept.where((ts >= cur_ts - F.make_interval(days=F.lit(lookback_days))) & (ts < cur_ts))
    new = without_loaded(O.gift_rows(in_window, "fold"), erp_donations)
    n_new = new.groupBy(F.col("shopify_order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("n_new_gifts"))
    older = (orders.where((F.col("landed_at") < cur_ts) & ~O.is_collected(F.col("displayFinancialStatus")))
             .select(F.col("id").alias("order_id"), "landed_at", "displayFinancialStatus"))
    # Kept orders are collected, so a row that isn't can't be the current one.
    latest = F.struct("landed_at", "displayFinancialStatus")
    earlier = (older.join(in_window.select("order_id", "status"), "order_id")
               .groupBy("order_id", "status").agg(F.max_by("displayFinancialStatus", latest).alias("old_status")))
    return earlier.join(n_new, "order_id").select("order_id", "old_status", "status", "n_new_gifts")


def gifts_by_source(store_gifts: DataFrame, member_gifts: DataFrame) -> DataFrame:
    s = store_gifts.select(F.lit(GIFT_SOURCE).alias("source"), "donation_type", "currency", "amount")
    m = member_gifts.select(F.lit(MEMBER_SOURCE).alias("source"), F.lit("Recurring").alias("donation_type"),
                            "currency", "amount")
    return (s.unionByName(m).groupBy("source", "donation_type", "currency")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(38,6)").alias("amount")))


def gifts_by_month(store_gifts: DataFrame, member_gifts: DataFrame) -> DataFrame:
    """Count and total of store and membership gifts per gift month, source, type and currency.

    month is the first seven characters of the gift's date ('' when the date
    is unknown); lifetime membership gifts count in the month the pledge began.
    """
    cols = ["donation_type", "currency", "amount", "donation_date"]
    s = store_gifts.select(F.lit(GIFT_SOURCE).alias("source"), *cols)
    m = member_gifts.select(F.lit(MEMBER_SOURCE).alias("source"),
                            F.lit("Recurring").alias("donation_type"), *cols[1:])
    month = F.coalesce(F.substring("donation_date", 1, 7), F.lit(""))
    return (s.unionByName(m).groupBy(month.alias("month"), "source", "donation_type", "currency")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(38,6)").alias("amount")))


def cross_source_match(contacts: DataFrame, customers_current: DataFrame) -> DataFrame:
    """Gift contacts and store accounts sharing a normalised e-mail."""
    c = contacts.where(F.col("email").isNotNull()).select(
        "contact_key", F.lower(strip_ws(F.col("email"))).alias("email"))
    s = (customers_current.select(F.col("id").alias("customer_id"),
                                  F.lower(strip_ws(F.col("email"))).alias("email"))
         .where(F.col("email").isNotNull() & (F.col("email") != "")))
    return (c.join(s, "email")
            .select("email", "contact_key", "customer_id",
                    (F.col("contact_key") == F.col("customer_id")).alias("same_id")))
