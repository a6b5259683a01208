"""Plans of the gift load against the ERP snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.operators import customers as K
from gyre.operators import giving as V
from gyre.operators import loads as L
from gyre.operators import members as M
from gyre.operators import orders as O
from gyre.operators import people as P
from gyre.plans.loads import materialize
from gyre.sources import read_table


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_orders")


def _headers(spark: SparkSession, root: str, for_gifts: dict[str, Column] | None = None) -> DataFrame:
    return O.current_headers(_orders(spark, root), read_table(spark, root, "gift_products"), for_gifts=for_gifts)


def new_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Gift keys of the current load not yet in the donations table."""
    gifts = O.gift_fact(_headers(spark, root))
    return L.without_loaded(gifts, read_table(spark, root, "erp_donations")).select(
        "shopify_order_id", "shopify_line_item_id", "amount")


def contact_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Existing contact or new-contact action per kept order."""
    return L.contact_resolution(_headers(spark, root), read_table(spark, root, "erp_contacts"))


def gift_sync(spark: SparkSession, root: str) -> DataFrame:
    """Gift rows a run over the whole table writes (plan of a dry run)."""
    return L.gift_sync_plan(_headers(spark, root), read_table(spark, root, "erp_contacts"),
                            read_table(spark, root, "erp_donations"))


def run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counters of one gift run."""
    return L.run_stats(_headers(spark, root), read_table(spark, root, "erp_contacts"),
                       read_table(spark, root, "erp_donations"))


def dedup_gift_keys(spark: SparkSession, root: str) -> DataFrame:
    """One gift row per (order, line) over all landed copies."""
    all_headers = O.order_header(_orders(spark, root), read_table(spark, root, "gift_products"))
    return L.dedup_gift_keys(all_headers)


def lookback_late_paid(spark: SparkSession, root: str, cursor: str = "2025-01-01T00:00:00Z",
                       lookback_days: int = 30) -> DataFrame:
    """Orders paid after an earlier run passed them, within the look-back window."""
    return L.lookback_late_paid(_orders(spark, root), _headers(spark, root),
                                read_table(spark, root, "erp_donations"), cursor, lookback_days)


def gifts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Count and total of store and membership gifts per source, type and currency."""
    store = O.gift_fact(_headers(spark, root))
    member = M.member_gifts(M.member_rows(read_table(spark, root, "member_pages")))
    return L.gifts_by_source(store, member)


def gifts_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Count and total of store and membership gifts per month, source, type and currency."""
    store = O.gift_fact(_headers(spark, root))
    member = M.member_gifts(M.member_rows(read_table(spark, root, "member_pages")))
    return L.gifts_by_month(store, member)


def cross_source_match(spark: SparkSession, root: str) -> DataFrame:
    """Gift donors matched to store customer accounts by e-mail."""
    contacts = O.contacts_newest(_headers(spark, root))
    customers = K.current_customers(read_table(spark, root, "shop_customers"))
    return L.cross_source_match(contacts, customers)


def donor_retention(spark: SparkSession, root: str) -> DataFrame:
    """New, retained, returned and lapsed donors per year, over all loaded gifts."""
    return L.donor_retention(read_table(spark, root, "erp_donations"))


def giving_report(spark: SparkSession, root: str) -> DataFrame:
    """Loaded gifts by year, source and campaign, with subtotals and distinct donors at every level."""
    return V.giving_report(read_table(spark, root, "erp_donations"))


def donor_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct donors of each campaign per month and over twelve months."""
    return V.donor_reach(V.donor_sketches(read_table(spark, root, "erp_donations")))


def annual_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Yearly donation receipts per person, over all accounts and guest orders."""
    donor = O.donor_columns()
    fields = {c: donor[c] for c in V.RECEIPT_FIELDS} | {"contact_key": L.contact_key(donor["customer_id"], F.col("order_id"))}
    kept = O.kept_headers(_headers(spark, root, fields))
    return V.annual_receipts(O.gift_rows(kept, keep=[*fields, "processed_at", "order_id"]), donor_merge(spark, root))


def recurring_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of monthly giving per donor."""
    donor = O.donor_columns()
    key = O.donor_key_col(*[donor[c] for c in ("first_name", "last_name", "email", "phone", "customer_id", "donor_name")])
    kept = O.kept_headers(_headers(spark, root, {"donor_key": key}))
    return V.recurring_streaks(O.gift_rows(kept, keep=["donor_key"]).where("donation_type = 'Recurring'"), materialize)


def gift_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Loaded store gifts against the store: missing, unknown, not collected, duplicate, changed or ok."""
    return L.gift_reconciliation(_headers(spark, root), read_table(spark, root, "erp_donations"))


def gift_sync_scheduled(spark: SparkSession, root: str, cut: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Gifts that a scheduled run writes after one that saw only what had landed before ``cut``."""
    landed = _orders(spark, root).where(F.col("landed_at") < F.lit(cut).cast("timestamp"))
    earlier = O.current_headers(landed, read_table(spark, root, "gift_products"))
    return L.scheduled_gifts(earlier, _headers(spark, root), read_table(spark, root, "erp_contacts"),
                             read_table(spark, root, "erp_donations"))


def gift_tag_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Tags that loaded and coming gifts still lack in the ERP."""
    return L.gift_tag_upsert(_headers(spark, root), read_table(spark, root, "erp_donations"),
                             read_table(spark, root, "erp_gift_tags"))


def donor_merge(spark: SparkSession, root: str) -> DataFrame:
    """Contacts of store, membership and ERP that are one person, by shared e-mails."""
    contacts = read_table(spark, root, "erp_contacts")
    members = M.member_rows(read_table(spark, root, "member_pages"))
    emails = M.member_email(members, M.pledge_emails(read_table(spark, root, "pledge_pages")))
    return P.donor_merge(P.store_records(_headers(spark, root, {})), M.member_contacts(members, emails, contacts),
                         P.erp_records(contacts), materialize)
