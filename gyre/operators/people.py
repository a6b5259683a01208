"""One person behind several contacts: records linked by shared e-mails, through any chain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyre.functions import strip_ws
from gyre.operators import loads as L
from gyre.operators import orders as O

ERP_PREFIX = "erp:"


def store_records(headers: DataFrame) -> DataFrame:
    """(contact_key, email) of every kept order; a customer has as many e-mails as their orders name."""
    donors = O.donor_columns()
    return O.kept_headers(headers).select(
        L.contact_key(donors["customer_id"], F.col("order_id")).alias("contact_key"), donors["email"].alias("email"))


def erp_records(erp_contacts: DataFrame) -> DataFrame:
    return erp_contacts.select(F.concat(F.lit(ERP_PREFIX), F.col("name")).alias("contact_key"),
                               F.col("email_id").alias("email"), F.col("shopify_customer_id").alias("same_as"))


def linked_groups(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Smallest node that each linked node reaches: (node, smallest), from links (a, b).

    Each round points every node at the smallest node that its neighbours know,
    and then follows that pointer once more, so that long chains shorten by
    leaps. ``keep`` stores a frame, so that a round doesn't repeat those before.
    """
    both = keep(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct())
    known = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("smallest")))
    while True:
        heard = both.join(known, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "smallest")
        told = known.unionByName(heard).groupBy("node").agg(F.min("smallest").alias("near"))
        ahead = known.select(F.col("node").alias("near"), F.col("smallest").alias("far"))
        new = told.join(ahead, "near", "left").select("node", F.least("near", "far").alias("smallest"))
        new = keep(new)
        if new.join(known, ["node", "smallest"], "left_anti").isEmpty():
            return new
        known = new


def donor_merge(store: DataFrame, members: DataFrame, erp: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Person of each contact record: the smallest contact key among the records linked with it.

    Records are linked by equal e-mails, trimmed and in lower case, and an ERP
    contact is also linked with the record whose key it carries. All records
    that share an e-mail are linked with the smallest of them, so n records take
    n - 1 links, and an e-mail of one record takes none. A record without links
    is its own person.
    """
    same = ["contact_key", "email"]
    rows = store.select(*same).unionByName(members.select(*same)).unionByName(erp.select(*same))
    rows = keep(rows.select("contact_key", F.lower(strip_ws(F.col("email"))).alias("email")).distinct())
    records = rows.select("contact_key").distinct()
    named = rows.where(F.col("email") != "")
    shared = named.groupBy("email").agg(F.min("contact_key").alias("b"), F.max("contact_key").alias("last")).where("b <> last")
    by_email = named.join(shared, "email").where("contact_key <> b").select(F.col("contact_key").alias("a"), "b")
    by_key = erp.select(F.col("contact_key").alias("a"), F.col("same_as").alias("b")).join(
        records.select(F.col("contact_key").alias("b")), "b", "left_semi")
    groups = linked_groups(by_email.unionByName(by_key), keep)
    persons = keep(records.join(groups, F.col("contact_key") == F.col("node"), "left").select(
        "contact_key", F.coalesce("smallest", "contact_key").alias("person_id")))
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_records"))
    return persons.join(sizes, "person_id").select("contact_key", "person_id", "n_records")
