"""Membership platform: member pages, pledge e-mails, member gifts and contacts.

Member pages side-load users and tiers in an ``included`` array. The lookups
by (type, id) run inside each page row with higher-order functions, so a
page is resolved where it is read and only one window (latest page per
member) shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gyre.functions import cents_to_money, first10

MEMBER_KEY_PREFIX = "patreon:"
MEMBER_CURRENCY = "USD"
ACTIVE_STATUS = "active_patron"
PAID_CHARGE = "Paid"


def _included_of(included: Column, kind: str, ident: Column) -> Column:
    """First included entry of the page with the given type and id (null when none)."""
    return F.try_element_at(
        F.filter(included, lambda x: (x["type"] == kind) & (x["id"] == ident)), F.lit(1))


def member_rows(pages: DataFrame) -> DataFrame:
    """One typed row per member id, from the latest page that lists it."""
    resolved = F.transform(
        F.coalesce(F.col("data"), F.array()),
        lambda m: F.struct(
            m["id"].alias("member_id"),
            m["relationships"]["user"]["data"]["id"].alias("user_id"),
            m["attributes"].alias("a"),
            _included_of(F.col("included"), "user",
                         m["relationships"]["user"]["data"]["id"])["attributes"]["email"]
            .alias("user_email"),
            F.transform(F.coalesce(m["relationships"]["currently_entitled_tiers"]["data"], F.array()),
                        lambda t: F.coalesce(
                            _included_of(F.col("included"), "tier", t["id"])["attributes"]["title"],
                            F.lit(""))).alias("tier_titles"),
            F.transform(F.coalesce(m["relationships"]["currently_entitled_tiers"]["data"], F.array()),
                        lambda t: t["id"]).alias("tier_ids"),
        ))
    members = pages.select("page_id", "fetched_at", F.explode(resolved).alias("m"))
    w = Window.partitionBy("m.member_id").orderBy(F.col("fetched_at").desc_nulls_last(),
                                                   F.col("page_id").desc())
    latest = (members.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1))
    return latest.select(
        F.col("m.member_id").alias("member_id"),
        F.col("m.user_id").alias("user_id"),
        F.col("m.a.full_name").alias("full_name"),
        F.col("m.a.patron_status").alias("patron_status"),
        F.col("m.a.currently_entitled_amount_cents").alias("entitled_cents"),
        F.col("m.a.last_charge_date").alias("last_charge_date"),
        F.col("m.a.last_charge_status").alias("last_charge_status"),
        F.col("m.a.lifetime_support_cents").alias("lifetime_cents"),
        F.col("m.a.pledge_relationship_start").alias("pledge_start"),
        F.col("m.user_email").alias("user_email"),
        F.col("m.tier_titles").alias("tier_titles"),
        F.col("m.tier_ids").alias("tier_ids"),
        "page_id",
    )


MEMBER_ROW_COLUMNS = ["member_id", "user_id", "full_name", "patron_status", "entitled_cents",
                      "last_charge_date", "last_charge_status", "lifetime_cents", "pledge_start",
                      "user_email", "tier_titles"]


def pledge_emails(pledges: DataFrame) -> DataFrame:
    """E-mail per user from pledge pages: largest page id, then last in the page wins."""
    users = (pledges.select("page_id", F.posexplode(F.coalesce(F.col("included"), F.array()))
                            .alias("pos", "x"))
             .where((F.col("x.type") == "user") & F.col("x.attributes.email").isNotNull()
                    & (F.col("x.attributes.email") != "")))
    return (users.groupBy(F.col("x.id").alias("user_id"))
            .agg(F.max_by(F.struct(F.col("x.attributes.email").alias("email"), "page_id"),
                          F.struct("page_id", "pos")).alias("w"))
            .select("user_id", "w.email", "w.page_id"))


def member_email(members: DataFrame, pledge: DataFrame) -> DataFrame:
    """Pledge e-mail when present, else the side-loaded user e-mail."""
    p = pledge.select(F.col("user_id").alias("_uid"), F.col("email").alias("_pledge"))
    j = members.join(p, members.user_id == p._uid, "left")
    own = F.nullif(F.col("user_email"), F.lit(""))
    return j.select("member_id",
                    F.coalesce(F.col("_pledge"), own).alias("email"),
                    F.when(F.col("_pledge").isNotNull(), F.lit("pledge"))
                    .when(own.isNotNull(), F.lit("member")).alias("origin"))


def _gated(members: DataFrame) -> DataFrame:
    return members.where(F.col("patron_status").isNotNull() & (F.col("patron_status") != ""))


def _campaign() -> Column:
    return F.concat(F.lit("Patreon - "),
                    F.when(F.size("tier_titles") > 0, F.array_join("tier_titles", ", "))
                    .otherwise(F.lit("General")))


def _has_monthly() -> Column:
    lcd = F.col("last_charge_date")
    return ((F.col("patron_status") == ACTIVE_STATUS) & (F.coalesce(F.col("entitled_cents"), F.lit(0)) > 0)
            & (F.col("last_charge_status") == PAID_CHARGE) & lcd.isNotNull() & (lcd != ""))


def _has_lifetime() -> Column:
    return F.coalesce(F.col("lifetime_cents"), F.lit(0)) > 0


MEMBER_GIFT_COLUMNS = ["shopify_order_id", "shopify_line_item_id", "shopify_order_name", "kind",
                       "donation_date", "amount", "currency", "campaign", "financial_status",
                       "donation_type", "donor_name"]


def member_gifts(members: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lifetime gift (cents > 0) and latest monthly gift (active, paid) per gated member."""
    extra = [F.col(c) for c in (keep or [])]
    g = _gated(members)
    order_id = F.concat(F.lit(MEMBER_KEY_PREFIX), F.col("member_id"))
    donor = F.coalesce(F.nullif(F.col("full_name"), F.lit("")), F.lit("Unknown Patron"))
    lifetime = g.where(_has_lifetime()).select(
        order_id.alias("shopify_order_id"),
        F.concat(order_id, F.lit(":lifetime")).alias("shopify_line_item_id"),
        F.lit("Patreon (backfill)").alias("shopify_order_name"),
        F.lit("lifetime").alias("kind"),
        first10(F.col("pledge_start")).alias("donation_date"),
        cents_to_money(F.col("lifetime_cents")).alias("amount"),
        F.lit(MEMBER_CURRENCY).alias("currency"),
        _campaign().alias("campaign"),
        F.coalesce(F.col("last_charge_status"), F.lit("")).alias("financial_status"),
        F.lit("Recurring").alias("donation_type"),
        donor.alias("donor_name"), *extra)
    monthly = g.where(_has_monthly()).select(
        order_id.alias("shopify_order_id"),
        F.concat(order_id, F.lit(":"), F.substring("last_charge_date", 1, 10)).alias("shopify_line_item_id"),
        F.concat(F.lit("Patreon "), F.substring("last_charge_date", 1, 7)).alias("shopify_order_name"),
        F.lit("monthly").alias("kind"),
        first10(F.col("last_charge_date")).alias("donation_date"),
        cents_to_money(F.col("entitled_cents")).alias("amount"),
        F.lit(MEMBER_CURRENCY).alias("currency"),
        _campaign().alias("campaign"),
        F.lit(PAID_CHARGE).alias("financial_status"),
        F.lit("Recurring").alias("donation_type"),
        donor.alias("donor_name"), *extra)
    return lifetime.unionByName(monthly)


def member_contacts(members: DataFrame, emails: DataFrame, erp_contacts: DataFrame) -> DataFrame:
    g = _gated(members)
    key = F.concat(F.lit(MEMBER_KEY_PREFIX), F.col("member_id"))
    existing = (erp_contacts.where(F.col("shopify_customer_id").isNotNull())
                .groupBy(F.col("shopify_customer_id").alias("_k"))
                .agg(F.min("name").alias("existing_contact")))
    base = g.select("member_id", key.alias("contact_key"),
                    F.coalesce(F.nullif(F.col("full_name"), F.lit("")), F.lit("Unknown Patron"))
                    .alias("donor_name"))
    return (base.join(emails.select("member_id", "email"), "member_id", "left")
            .join(existing, F.col("contact_key") == F.col("_k"), "left")
            .select("contact_key", "donor_name", "email", F.lit("").alias("first_name"),
                    F.lit("").alias("last_name"), F.lit("Individual").alias("donor_type"),
                    "existing_contact"))


def member_gate(members: DataFrame) -> DataFrame:
    skipped = F.col("patron_status").isNull() | (F.col("patron_status") == "")
    lt, mo = _has_lifetime(), _has_monthly()
    outcome = (F.when(skipped, F.lit("skipped"))
               .when(lt & mo, F.lit("both"))
               .when(lt, F.lit("lifetime_only"))
               .when(mo, F.lit("monthly_only"))
               .otherwise(F.lit("none")))
    return (members.select("patron_status", outcome.alias("outcome"))
            .groupBy("patron_status", "outcome").agg(F.count(F.lit(1)).alias("n")))


def tier_membership(pages: DataFrame, members: DataFrame) -> DataFrame:
    tiers = (pages.select(F.explode(F.coalesce(F.col("included"), F.array())).alias("x"))
             .where(F.col("x.type") == "tier")
             .groupBy(F.col("x.id").alias("tier_id"))
             .agg(F.max("x.attributes.title").alias("title"),
                  F.max("x.attributes.amount_cents").alias("amount_cents")))
    ent = (members.select("member_id", "patron_status", F.explode("tier_ids").alias("tier_id"))
           .groupBy("tier_id")
           .agg(F.countDistinct("member_id").alias("n_members"),
                F.countDistinct(F.when(F.col("patron_status") == ACTIVE_STATUS, F.col("member_id")))
                .alias("n_active")))
    return ent.join(tiers, "tier_id", "left").select("tier_id", "title", "n_members", "n_active",
                                                     "amount_cents")
