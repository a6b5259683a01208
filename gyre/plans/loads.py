"""Batch loads that plan and write: gift, membership, catalog, customer and sales orders.

Each load reads the landed tables and the ERP snapshot under ``root`` plus
whatever earlier runs wrote under ``out``, plans the rows to write with the
operators, and (unless ``dry_run``) appends them to tables under ``out``.
A second run over the same input therefore plans nothing new. The plan is
materialised once per run (a reliable checkpoint in the cluster's shared
checkpoint folder when one is configured) so every write reuses it instead
of recomputing the joins, and a lost executor only costs a recomputed task.
A dry run only builds the plan: nothing is computed until it is read.

The ``(spark, root)`` functions return the plan of a run with no earlier
output, which is what a dry run reports.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.operators import catalog as C
from gyre.operators import customers as K
from gyre.operators import events as E
from gyre.operators import giving as V
from gyre.operators import loads as L
from gyre.operators import members as M
from gyre.operators import orders as O
from gyre.operators import sales as S
from gyre.operators.counters import hit, observed, tally, tally_aggregates
from gyre.session import checkpoint_dir, shared
from gyre.sources import read_table
from gyre.sources.landed import read_landing
from gyre.sources.schemas import SCHEMAS


@dataclass
class RunResult:
    """Plan of a run, the tables it wrote (empty on a dry run) and its counters.

    The counters are built on first use, so a caller that only reads the
    plan does not pay for planning them.
    """

    plan: DataFrame
    make_counters: Callable[[], DataFrame]
    written: dict[str, DataFrame] = field(default_factory=dict)
    _counters: DataFrame | None = field(default=None, repr=False)

    @property
    def counters(self) -> DataFrame:
        if self._counters is None:
            self._counters = self.make_counters()
        return self._counters


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _written(spark: SparkSession, out: str | None, name: str, schema: str) -> DataFrame | None:
    if not out:
        return None
    path = f"{out.rstrip('/')}/{name}"
    if not _exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def _with_written(spark: SparkSession, root: str, out: str | None, name: str) -> DataFrame:
    """ERP snapshot table plus the rows earlier runs appended to ``out/<name>``."""
    base = read_table(spark, root, name)
    more = _written(spark, out, name, SCHEMAS[name])
    return base if more is None else base.unionByName(more)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame used by several branches once.

    With a shared checkpoint folder configured this is a reliable checkpoint
    (lineage cut, survives lost executors); otherwise the frame is persisted
    in memory and on disk, and lost blocks are recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _append(df: DataFrame, out: str, name: str) -> None:
    df.write.mode("append").parquet(f"{out.rstrip('/')}/{name}")


def write_snapshot(spark: SparkSession, out: str, kind: str, run_id: str, tables: dict[str, DataFrame]) -> None:
    """Write whole tables to a folder of the run's own, which counts once the run is noted as finished."""
    for name, df in tables.items():
        _append(df, f"{out.rstrip('/')}/{kind}/{run_id}", name)
    _append(spark.range(1).select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("finished")), out, f"{kind}_runs")


def last_snapshot(spark: SparkSession, out: str | None, kind: str) -> str | None:
    """Folder of the tables that the last finished run wrote."""
    runs = _written(spark, out, f"{kind}_runs", "run_id string, finished timestamp")
    last = None if runs is None else runs.agg(F.max_by("run_id", "finished")).first()[0]
    return last and f"{out.rstrip('/')}/{kind}/{last}"


def _run_id() -> str:
    return uuid.uuid4().hex[:12]


# --------------------------------------------------------------------------
# gift load
# --------------------------------------------------------------------------

CURSOR_SCHEMA = "cursor string, n_read bigint, landed_at timestamp, run_id string"


def stored_cursor(spark: SparkSession, out: str | None) -> str | None:
    """Largest processedAt text that a full run has read."""
    return _last_read(spark, out)[0]


def _last_read(spark: SparkSession, out: str | None) -> tuple[str | None, int | None]:
    """The stored cursor, and the latest landing (microseconds) that a full run has seen."""
    runs = _written(spark, out, "gift_cursor", CURSOR_SCHEMA)
    return (None, None) if runs is None else tuple(runs.agg(F.max("cursor"), F.max(F.unix_micros("landed_at"))).first())


def contact_rows(new: DataFrame) -> DataFrame:
    """Rows of the contacts table; each keeps its contact key, so that later runs find it."""
    return new.select(L.new_contact_name(F.col("contact_key")).alias("name"), "first_name", "last_name",
                      F.col("email").alias("email_id"), "phone", F.col("contact_key").alias("shopify_customer_id"),
                      "donor_type", F.current_timestamp().alias("creation"))


def _not_yet_noted(rows: DataFrame, spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """Rows that no earlier run wrote to the table ``name``, compared by the columns of ``schema``."""
    noted = _written(spark, out, name, schema)
    if noted is None:
        return rows
    same = reduce(lambda x, y: x & y, [rows[c].eqNullSafe(noted[c]) for c in noted.columns])
    return rows.join(noted, same, "left_anti")


def run_gift_sync(spark: SparkSession, root: str, out: str | None = None, dry_run: bool = False,
                  since: str | None = None, limit: int | None = None,
                  landing: str | None = None, keep_test: bool = False, keep_unpaid: bool = False) -> RunResult:
    """Turn landed store orders into new contacts, gift rows and gift tags.

    Reads orders processed from ``since`` on. Without it, a run reads orders
    from the stored cursor on, and older ones whose current copy landed since
    the last full run: paid late, changed or delivered late. Gifts loaded
    already are never written again. The cursor advances to the largest
    processedAt text read, only on a full (unlimited) run that is not a dry run.

    With ``landing``, orders come from a landing table (see :func:`gyre.sources.landed.land`)
    instead of ``root``. The current copy of an order that has changed lies in
    the partitions landed since the last full run, so no others are read.

    ``keep_test`` and ``keep_unpaid`` also turn test orders and unpaid ones into gifts.
    ``limit`` reads that many of the newest orders, as a sample.
    """
    start = since or O.DEFAULT_START
    cursor, landed = (None, None) if since else _last_read(spark, out)
    writing = bool(out) and not dry_run
    orders = read_landing(spark, landing, "shop_orders", landed) if landing else read_table(spark, root, "shop_orders")
    headers = O.current_headers(orders, read_table(spark, root, "gift_products"), keep_test, keep_unpaid)
    if cursor is not None and landed is not None:
        late = F.coalesce(F.unix_micros("landed_at") >= landed, F.lit(True))
        headers = headers.where((F.col("processed_at") >= cursor) | late)
    if limit is not None:
        newest = O.newest_orders(O.current_orders(orders), limit).select("order_id")
        headers = headers.join(newest, "order_id", "left_semi")
    if writing:
        headers = materialize(headers)
    contacts = _with_written(spark, root, out, "erp_contacts")
    donations = _with_written(spark, root, out, "erp_donations")
    plan = L.gift_sync_plan(headers, contacts, donations, start)
    if not writing:
        return RunResult(plan=plan, make_counters=lambda: L.run_stats(headers, contacts, donations, start))
    plan = materialize(plan)
    run_id = _run_id()
    new_contacts = materialize(contact_rows(L.new_store_contacts(headers, contacts, start)))
    gift_rows = L.donation_rows(L.gift_rows_of(plan))
    tags = L.tag_rows(L.gift_tag_upsert(headers, gift_rows, _with_written(spark, root, out, "erp_gift_tags"), start))
    quarantine = _not_yet_noted(O.order_quarantine(orders), spark, out, "order_quarantine",
                                "order_id string, landed_at timestamp, reason string").withColumn("run_id", F.lit(run_id))
    # The counters fill while the tables are written. Gifts come last: a run that dies before them is repeated whole.
    outcomes = O.with_gate(L.run_headers(headers, start)).select("order_id", "reason", "n_gift_lines")
    reasons = {name: F.col("reason") == name for name in ("test", "unpaid", "not_gift", "kept")}
    gift_lines = F.when(reasons["kept"], F.col("n_gift_lines"))
    outcomes, orders_seen = observed(outcomes, {"seen": F.lit(1), "gift_lines": gift_lines} | reasons)
    watched = {name: observed(df, {"n": F.lit(1)}) for name, df in (("erp_contacts", new_contacts), ("erp_gift_tags", tags), ("erp_donations", gift_rows))}
    _append(outcomes.drop("n_gift_lines").withColumn("run_id", F.lit(run_id)), out, "gift_run_orders")
    for name, (df, _) in watched.items():
        _append(df, out, name)
    made = {name: seen.get["n"] for name, (_, seen) in watched.items()}
    seen = orders_seen.get
    counts = {("order", "seen"): seen["seen"], ("order", "skipped_test"): seen["test"], ("order", "skipped_unpaid"): seen["unpaid"],
              ("order", "skipped_not_gift"): seen["not_gift"], ("order", "transformed"): seen["kept"],
              ("contact", "created"): made["erp_contacts"], ("contact", "reused"): seen["kept"] - made["erp_contacts"],
              ("gift", "created"): made["erp_donations"], ("gift", "skipped_existing"): seen["gift_lines"] - made["erp_donations"],
              ("tag", "applied"): made["erp_gift_tags"]}
    counters = spark.createDataFrame([(*key, n) for key, n in counts.items()], "entity string, action string, n bigint")
    _append(counters.withColumn("run_id", F.lit(run_id)), out, "gift_run_stats")
    _append(quarantine, out, "order_quarantine")
    if limit is None:
        read = O.high_water(headers, start).crossJoin(headers.agg(F.max("landed_at").alias("landed_at")))
        if read.where(F.col("cursor").isNotNull()).limit(1).count():
            _append(read.withColumn("run_id", F.lit(run_id)), out, "gift_cursor")
    return RunResult(plan, lambda: counters, {"erp_contacts": new_contacts, "erp_donations": gift_rows, "erp_gift_tags": tags})


def run_gift_tag_upsert(spark: SparkSession, root: str, out: str | None = None, dry_run: bool = False) -> DataFrame:
    """Attach missing tags to the gifts that are loaded; returns the plan, coming gifts included."""
    headers = O.current_headers(read_table(spark, root, "shop_orders"), read_table(spark, root, "gift_products"))
    plan = L.gift_tag_upsert(headers, _with_written(spark, root, out, "erp_donations"), _with_written(spark, root, out, "erp_gift_tags"))
    if out and not dry_run:
        plan = materialize(plan)
        _append(L.tag_rows(plan), out, "erp_gift_tags")
    return plan


# --------------------------------------------------------------------------
# membership load
# --------------------------------------------------------------------------

MEMBERSHIP_COLUMNS = ["shopify_order_id", "shopify_line_item_id", "kind", "contact", "contact_is_new",
                      "donor_name", "donor_email", "donation_date", "amount", "currency", "campaign",
                      "financial_status", "source"]


def membership_plan(members: DataFrame, pledge: DataFrame, contacts: DataFrame,
                    donations: DataFrame) -> DataFrame:
    """New membership gifts with their contacts; also the name that stands for an order's."""
    emails = M.member_email(members, M.pledge_emails(pledge))
    gifts = M.member_gifts(members, keep=["member_id"])
    new = L.without_loaded(gifts, donations)
    existing = L.contact_by_key(contacts)
    key = F.concat(F.lit(M.MEMBER_KEY_PREFIX), F.col("member_id"))
    return (new.join(emails.select("member_id", F.col("email").alias("donor_email")), "member_id", "left")
            .join(existing, key == F.col("_cid"), "left")
            .withColumn("contact_is_new", F.col("existing_contact").isNull())
            .withColumn("contact", F.coalesce(F.col("existing_contact"), L.new_contact_name(key)))
            .withColumn("source", F.lit(L.MEMBER_SOURCE))
            .select(*MEMBERSHIP_COLUMNS, "shopify_order_name"))


def new_member_contacts(members: DataFrame, pledge: DataFrame, contacts: DataFrame) -> DataFrame:
    found = M.member_contacts(members, M.member_email(members, M.pledge_emails(pledge)), contacts)
    return L.new_member_contacts(found, contacts)


def membership_stats(members: DataFrame, new_contacts: DataFrame, plan: DataFrame) -> DataFrame:
    """Counters of a membership run: members seen and skipped, contacts and gifts created."""
    status = F.col("patron_status")
    by_member = tally(members, {("seen",): F.lit(1),
                                ("skipped_status",): hit(status.isNull() | (status == ""))})
    by_contact = tally_aggregates(new_contacts, {("contact_created",): F.count(F.lit(1))})
    by_gift = tally_aggregates(plan, {("gift_created",): F.count(F.lit(1))})
    return by_member.unionByName(by_contact).unionByName(by_gift)


def run_membership_sync(spark: SparkSession, root: str, out: str | None = None,
                        dry_run: bool = False) -> RunResult:
    """Member contacts and lifetime / monthly gifts not loaded yet (no tags)."""
    writing = bool(out) and not dry_run
    members = M.member_rows(read_table(spark, root, "member_pages"))
    if writing:
        members = materialize(members)
    pledge = read_table(spark, root, "pledge_pages")
    contacts = _with_written(spark, root, out, "erp_contacts")
    plan = membership_plan(members, pledge, contacts, _with_written(spark, root, out, "erp_donations"))
    new_contacts = contact_rows(new_member_contacts(members, pledge, contacts))
    if writing:
        plan, new_contacts = materialize(plan), materialize(new_contacts)
    def counters() -> DataFrame:
        return membership_stats(members, new_contacts, plan)

    result = RunResult(plan=plan.select(*MEMBERSHIP_COLUMNS), make_counters=counters)
    if not writing:
        return result
    run_id = _run_id()
    gifts = L.donation_rows(L.gift_rows_of(plan))
    _append(new_contacts, out, "erp_contacts")
    _append(gifts, out, "erp_donations")
    _append(result.counters.withColumn("run_id", F.lit(run_id)), out, "membership_run_stats")
    result.written = {"erp_contacts": new_contacts, "erp_donations": gifts}
    return result


def gift_load(spark: SparkSession, root: str) -> DataFrame:
    """Gifts that the store and membership runs add, with every column of the ERP's gift table."""
    contacts, donations = (read_table(spark, root, name) for name in ("erp_contacts", "erp_donations"))
    headers = O.current_headers(read_table(spark, root, "shop_orders"), read_table(spark, root, "gift_products"))
    members = M.member_rows(read_table(spark, root, "member_pages"))
    plans = L.gift_sync_plan(headers, contacts, donations), membership_plan(members, read_table(spark, root, "pledge_pages"), contacts, donations)
    return reduce(DataFrame.unionByName, map(L.gift_rows_of, plans))


def contact_load(spark: SparkSession, root: str) -> DataFrame:
    """Contacts that the gift and membership runs add, also for donors whose gifts are loaded."""
    contacts = read_table(spark, root, "erp_contacts")
    headers = O.current_headers(read_table(spark, root, "shop_orders"), read_table(spark, root, "gift_products"))
    members = M.member_rows(read_table(spark, root, "member_pages"))
    return L.new_store_contacts(headers, contacts).unionByName(
        new_member_contacts(members, read_table(spark, root, "pledge_pages"), contacts))


def membership_sync(spark: SparkSession, root: str) -> DataFrame:
    """New membership gifts with their contacts (plan of a run)."""
    return run_membership_sync(spark, root, None, dry_run=True).plan


# --------------------------------------------------------------------------
# customer load
# --------------------------------------------------------------------------

CUSTOMER_SYNC_COLUMNS = ["shopify_customer_id", "customer_name", "customer_type", "disabled",
                         "customer_group", "territory", "has_address"]


def run_customer_sync(spark: SparkSession, root: str, out: str | None = None,
                      dry_run: bool = False, limit: int | None = None) -> RunResult:
    """New store customers (with at least one order) and their shipping addresses.

    ``limit`` looks at that many customers only, the first by id, as a sample.
    """
    writing = bool(out) and not dry_run
    cur = K.current_customers(read_table(spark, root, "shop_customers"))
    if limit is not None:
        cur = cur.orderBy("id").limit(limit)
    if writing:
        cur = materialize(cur)
    orders = read_table(spark, root, "shop_orders")
    erp_customers = _with_written(spark, root, out, "erp_customers")
    plan_full = K.customer_sync_plan(cur, orders, erp_customers)
    if writing:
        plan_full = materialize(plan_full)
    plan = plan_full.select(*CUSTOMER_SYNC_COLUMNS)
    result = RunResult(plan=plan, make_counters=lambda: K.customer_stats(cur, orders, erp_customers))
    if not writing:
        return result
    run_id = _run_id()
    customers = plan_full.select(
        K.new_customer_name().alias("name"), "customer_name", "shopify_customer_id", "customer_type",
        F.col("disabled").cast("int").alias("disabled"), "customer_group", "territory")
    addrs = K.address_rows(K.addresses(plan_full).withColumn("customer", K.new_customer_name())
                           .withColumn("address_name", F.lit(None).cast("string")))
    _append(customers, out, "erp_customers")
    _append(addrs, out, "erp_addresses")
    _append(result.counters.withColumn("run_id", F.lit(run_id)), out, "customer_run_stats")
    result.written = {"erp_customers": customers, "erp_addresses": addrs}
    return result


def run_address_upsert(spark: SparkSession, root: str, out: str | None = None, dry_run: bool = False) -> DataFrame:
    """Write new and changed shipping addresses of known customers; returns the plan."""
    rows = K.customer_rows(K.current_customers(read_table(spark, root, "shop_customers")))
    plan = K.address_upsert(rows, _with_written(spark, root, out, "erp_customers"), _with_written(spark, root, out, "erp_addresses"))
    if out and not dry_run:
        plan = materialize(plan)
        _append(K.address_rows(plan), out, "erp_addresses")
    return plan


def customer_sync(spark: SparkSession, root: str) -> DataFrame:
    """Customers a customer load writes, with whether an address is written."""
    return run_customer_sync(spark, root, None, dry_run=True).plan


# --------------------------------------------------------------------------
# sales-order backfill
# --------------------------------------------------------------------------

def run_sales_order_backfill(spark: SparkSession, root: str, out: str | None = None,
                             dry_run: bool = False, limit: int | None = None) -> RunResult:
    """One sales order per paid order with resolvable merchandise lines, not yet written.

    ``limit`` looks at that many paid orders only, the newest, as a sample.
    """
    writing = bool(out) and not dry_run
    headers = O.current_headers(read_table(spark, root, "shop_orders"),
                                read_table(spark, root, "gift_products"))
    if limit is not None:
        newest = O.newest_orders(S.paid_headers(headers), limit).select("order_id")
        headers = headers.join(newest, "order_id", "left_semi")
    if writing:
        headers = materialize(headers)
    lookup = C.item_lookup(catalog_tables(spark, root, out)["erp_items"])
    customers = _with_written(spark, root, out, "erp_customers")
    written = _with_written(spark, root, out, "erp_sales_orders")
    plan = S.not_yet_written(S.sales_orders(headers, lookup, customers), written)
    if writing:
        plan = materialize(plan)
    def counters() -> DataFrame:
        return S.backfill_stats(S.backfill_outcomes(headers, lookup, customers, written))

    result = RunResult(plan=plan, make_counters=counters)
    if not writing:
        return result
    run_id = _run_id()
    orders = plan.select(
        F.concat(F.lit("SO-"), F.upper(F.substring(F.sha2("shopify_order_id", 256), 1, 16))).alias("name"),
        "shopify_order_id", "customer", "transaction_date",
        F.col("total_amount").cast("double").alias("grand_total"), "currency",
        F.lit(0).alias("docstatus"))
    items = (S.sales_order_lines(headers, lookup).where("resolved")
             .join(plan.select(F.col("shopify_order_id").alias("order_id")), "order_id", "left_semi"))
    errors = _not_yet_noted(S.backfill_errors(headers, lookup), spark, out, "sales_order_errors",
                            "order_id string, error string").withColumn("run_id", F.lit(run_id))
    _append(orders, out, "erp_sales_orders")
    _append(items.withColumn("run_id", F.lit(run_id)), out, "erp_sales_order_items")
    _append(errors, out, "sales_order_errors")
    _append(result.counters.withColumn("run_id", F.lit(run_id)), out, "backfill_run_stats")
    result.written = {"erp_sales_orders": orders, "erp_sales_order_items": items}
    return result


def sales_order_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Sales orders a backfill run writes."""
    return run_sales_order_backfill(spark, root, None, dry_run=True).plan


# --------------------------------------------------------------------------
# catalog load
# --------------------------------------------------------------------------

def catalog_plan(cur: DataFrame, erp_items: DataFrame, erp_item_prices: DataFrame,
                 publish: bool = True) -> dict[str, DataFrame]:
    """Every plan of a whole-catalog run, keyed by target."""
    items = C.item_upsert(cur, erp_items)
    degraded = C.degraded_products(cur, erp_items, items)
    variants = C.variant_upsert(cur, erp_items, degraded)
    return {
        "items": items,
        "variants": variants,
        "prices": C.price_upsert(cur, erp_items, erp_item_prices, items, degraded, variants),
        "listings": C.listing_upsert(cur, erp_items, publish, items),
        "item_groups": C.missing_groups(cur, erp_items),
        "attribute_values": C.unique_abbr(C.attribute_values(cur)),
        "duplicate_sku_rejects": C.duplicate_sku_rejects(cur),
        "degraded_products": degraded,
    }


def catalog_summary(plans: dict[str, DataFrame]) -> DataFrame:
    """One row per planned catalog change: target, key, action."""
    rows = [
        plans["items"].select(F.lit("item").alias("target"), F.col("item_code").alias("key"), "action"),
        plans["variants"].select(F.lit("variant").alias("target"), F.col("item_code").alias("key"), "action"),
        plans["prices"].select(F.lit("price").alias("target"), F.col("item_code").alias("key"), "action"),
        plans["listings"].select(F.lit("listing").alias("target"), F.col("item_code").alias("key"), "action"),
        plans["item_groups"].select(F.lit("item_group").alias("target"), F.col("item_group").alias("key"),
                                    F.lit("insert").alias("action")),
        plans["attribute_values"].select(F.lit("attribute_value").alias("target"),
                                         F.concat_ws("=", "attribute", "value").alias("key"),
                                         F.lit("ensure").alias("action")),
    ]
    return reduce(DataFrame.unionByName, rows)


CATALOG_TABLES = ("erp_items", "erp_item_prices", "erp_item_attributes", "erp_listings")


def catalog_tables(spark: SparkSession, root: str, out: str | None) -> dict[str, DataFrame]:
    """The ERP's catalog tables as the last finished run left them; before any run the snapshot, without storefront listings."""
    last = last_snapshot(spark, out, "catalog")
    if last is None:
        return {name: read_table(spark, root, name) for name in CATALOG_TABLES[:3]} | {"erp_listings": spark.createDataFrame([], SCHEMAS["erp_listings"])}
    return {name: _written(spark, last, name, SCHEMAS[name]) for name in CATALOG_TABLES}


def run_catalog_sync(spark: SparkSession, root: str, out: str | None = None, dry_run: bool = False,
                     publish: bool = True, limit: int | None = None) -> RunResult:
    """Plan and apply items, variants, prices, listings and attribute values.

    A run writes whole new catalog tables in a folder of its own, which counts
    once the run is noted as finished; the next run reads them. New variants
    whose code another item holds are reported, not written. ``limit`` looks at
    that many products only, the first by title, as a sample.
    """
    writing = bool(out) and not dry_run
    cur = C.current_products(read_table(spark, root, "shop_products"),
                             read_table(spark, root, "gift_products"))
    if limit is not None:
        cur = cur.orderBy("title", "product_id").limit(limit)
    cur = materialize(cur) if writing else shared(cur)
    erp_items, erp_item_prices, erp_attributes, erp_listings = catalog_tables(spark, root, out).values()
    plans = catalog_plan(cur, erp_items, erp_item_prices, publish)
    def counters() -> DataFrame:
        return C.catalog_stats(cur, erp_items, erp_item_prices)

    result = RunResult(plan=catalog_summary(plans), make_counters=counters)
    if not writing:
        return result
    run_id = _run_id()
    plans["taken_codes"] = plans["variants"].where(F.col("action") == "insert").join(erp_items, "item_code", "left_semi")
    for name, df in plans.items():
        _append(df, f"{out}/catalog_plan/{run_id}", name)
    applied = materialize(C.catalog_apply(cur, erp_items, erp_item_prices, publish))
    merged = C.attribute_merge(erp_attributes, C.attribute_values(cur))
    tables = {"erp_items": C.items_after(applied), "erp_item_prices": C.prices_after(applied, erp_item_prices),
              "erp_item_attributes": C.attributes_after(merged, erp_attributes),
              "erp_listings": C.listings_after(plans["listings"], erp_listings)}
    write_snapshot(spark, out, "catalog", run_id, tables)
    _append(result.counters.withColumn("run_id", F.lit(run_id)), out, "catalog_run_stats")
    result.written = plans | catalog_tables(spark, root, out)
    return result


def catalog_sync(spark: SparkSession, root: str) -> DataFrame:
    """Every change a whole-catalog run plans (target, key, action)."""
    return run_catalog_sync(spark, root, None, dry_run=True).plan


# --------------------------------------------------------------------------
# the whole shop
# --------------------------------------------------------------------------

MIGRATED = ["shopify_order_id", "shopify_order_name", "shopify_customer_id", "customer_is_new", "transaction_date", "currency",
            "n_items", "total_amount"]


def run_shop_migration(spark: SparkSession, root: str, out: str | None = None, dry_run: bool = False) -> DataFrame:
    """Move catalog, customers and sales orders to the ERP, each finding what the ones before wrote.

    Returns the sales orders that the run writes. They are planned on the item
    and customer tables as the first two loads leave them, so a dry run gives
    the same rows. Each load writes its own counters and rejects.
    """
    products = shared(C.current_products(read_table(spark, root, "shop_products"), read_table(spark, root, "gift_products")))
    items, prices, _, _ = catalog_tables(spark, root, out).values()
    after = C.items_after(C.catalog_apply(products, items, prices))
    orders, customers = read_table(spark, root, "shop_orders"), _with_written(spark, root, out, "erp_customers")
    found = K.customer_sync_plan(K.current_customers(read_table(spark, root, "shop_customers")), orders, customers)
    new = found.select(K.new_customer_name().alias("name"), "shopify_customer_id", F.lit(True).alias("is_new"))
    known = customers.select("name", "shopify_customer_id", F.lit(False).alias("is_new")).unionByName(new)
    headers = O.current_headers(orders, read_table(spark, root, "gift_products"))
    sales = S.sales_orders(headers, C.item_lookup(after), known, keep=["customer_id", "known"])
    sales = S.not_yet_written(sales, _with_written(spark, root, out, "erp_sales_orders"))
    fresh = new.select(F.col("shopify_customer_id").alias("customer_id"), "is_new")
    # Guests have no customer id; their orders' own keep them from meeting in one task.
    guest = F.concat(F.lit("\u0000"), F.col("shopify_order_id"))
    plan = sales.withColumn("customer_id", F.coalesce("customer_id", guest)).join(fresh, "customer_id", "left").withColumns({
        "shopify_customer_id": F.when(F.col("known"), F.col("customer_id")), "customer_is_new": F.coalesce("is_new", F.lit(False))}).select(*MIGRATED)
    if out and not dry_run:
        plan = materialize(plan)
        plan.count()
        for load in (run_catalog_sync, run_customer_sync, run_sales_order_backfill):
            load(spark, root, out)
    return plan


def shop_migration(spark: SparkSession, root: str) -> DataFrame:
    """Sales orders that moving the whole shop writes."""
    return run_shop_migration(spark, root, None, dry_run=True)


# --------------------------------------------------------------------------
# merged tables
# --------------------------------------------------------------------------

def run_donor_merge(persons: DataFrame, out: str) -> str:
    """Write the merged donors, one per person, and the records behind each; returns their folder.

    ``persons`` come from :func:`gyre.operators.people.donor_merge`.
    """
    spark = persons.sparkSession
    donors = persons.groupBy("person_id").agg(F.max("n_records").alias("n_records"))
    write_snapshot(spark, out, "donors", _run_id(), {"donors": donors, "donor_records": persons.select("contact_key", "person_id")})
    return last_snapshot(spark, out, "donors")


def run_customer_merge(spark: SparkSession, root: str, out: str) -> str:
    """Write the current-customers table from all landed snapshots; returns its folder."""
    write_snapshot(spark, out, "customers", _run_id(), {"current_customers": K.customer_current_merge(read_table(spark, root, "shop_customers"))})
    return last_snapshot(spark, out, "customers")


def run_donor_reach(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Add new gifts to the stored donor sketches, and report from all of them.

    Only gifts modified since the last run are read, those of the same moment
    again: a donor counted twice changes nothing.
    """
    donations = _with_written(spark, root, out, "erp_donations")
    seen = _written(spark, out, "donor_sketches", SKETCHES)
    last = None if seen is None else seen.agg(F.max(F.unix_micros("modified"))).first()[0]
    if last is not None:
        donations = donations.where((F.unix_micros("modified") >= last) | F.col("modified").isNull())
    until = donations.agg(F.max("modified")).scalar()
    _append(V.donor_sketches(donations).withColumn("modified", until), out, "donor_sketches")
    return V.donor_reach(_written(spark, out, "donor_sketches", SKETCHES))


SKETCHES = "campaign string, month date, donors binary, modified timestamp"


def run_event_rejects(events: DataFrame, out: str) -> DataFrame:
    """Write events whose properties can't be read, with the reason."""
    rejects = events.withColumn("reason", E.reject_reason(F.col("props"))).where("reason is not null")
    _append(rejects, out, "event_rejects")
    return rejects
