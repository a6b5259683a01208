"""Store customers: current snapshots, ERP customer rows, addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gyre.functions import clean, country_fix, gid_digits, join_names, strip_ws
from gyre.operators.counters import hit, tally
from gyre.operators.versions import current_version

CUSTOMER_GROUP = "Individual"
TERRITORY = "All Territories"
DEFAULT_CURRENCY = "CAD"
ADDRESS_TYPE = "Shipping"
TITLE_MAX = 140


def current_customers(customers: DataFrame) -> DataFrame:
    """Latest snapshot per customer id (ties: smaller state), with snapshot counts."""
    return current_version(customers, "id", ["state"], {"n_snapshots": F.count(F.lit(1))})


def customer_name_col() -> Column:
    return F.coalesce(join_names(clean(F.col("firstName")), clean(F.col("lastName"))),
                      clean(F.col("displayName")), clean(F.col("email")),
                      F.concat(F.lit("Customer "), gid_digits(F.col("id"))))


def customer_name(cur: DataFrame) -> DataFrame:
    return cur.select(F.col("id").alias("customer_id"), customer_name_col().alias("customer_name"))


def customer_rows(cur: DataFrame) -> DataFrame:
    """ERP customer row of each current store customer."""
    company = strip_ws(F.col("defaultAddress.company"))
    return cur.select(
        F.col("id").alias("shopify_customer_id"),
        customer_name_col().alias("customer_name"),
        F.when(F.coalesce(company, F.lit("")) != "", F.lit("Company")).otherwise(F.lit("Individual"))
        .alias("customer_type"),
        F.coalesce(F.lower(strip_ws(F.col("state"))) == "disabled", F.lit(False)).alias("disabled"),
        F.lit(CUSTOMER_GROUP).alias("customer_group"),
        F.lit(TERRITORY).alias("territory"),
        F.lit(DEFAULT_CURRENCY).alias("default_currency"),
        F.coalesce(strip_ws(F.col("email")), F.lit("")).alias("shopify_email"),
        F.col("defaultAddress").alias("_address"),
    )


CUSTOMER_ROW_COLUMNS = ["shopify_customer_id", "customer_name", "customer_type", "disabled",
                        "customer_group", "territory", "default_currency", "shopify_email"]


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with at least one order (any status or copy) and their distinct order count."""
    counts = (orders.where(F.col("customer.id").isNotNull())
              .groupBy(F.col("customer.id").alias("customer_id"))
              .agg(F.countDistinct("id").alias("n_orders")))
    ids = customers.select(F.col("id").alias("customer_id")).distinct()
    return counts.join(ids, "customer_id", "left_semi")


def new_customers(rows: DataFrame, erp_customers: DataFrame) -> DataFrame:
    existing = erp_customers.select(F.col("shopify_customer_id").alias("_id")).where(
        F.col("_id").isNotNull())
    return rows.join(existing, rows.shopify_customer_id == existing._id, "left_anti")


def addresses(new_rows: DataFrame) -> DataFrame:
    """Shipping address of each new customer whose default address has a first line."""
    a = F.col("_address")

    def c(x: Column) -> Column:
        return F.coalesce(strip_ws(x), F.lit(""))

    title = F.when(F.col("customer_type") == "Company", strip_ws(a["company"])).otherwise(F.col("customer_name"))
    title = F.substring(title, 1, TITLE_MAX)
    state = F.coalesce(F.nullif(c(a["provinceCode"]), F.lit("")), c(a["province"]))
    return (new_rows.where(a.isNotNull() & (c(a["address1"]) != ""))
            .select("shopify_customer_id", title.alias("address_title"),
                    F.lit(ADDRESS_TYPE).alias("address_type"),
                    c(a["address1"]).alias("line1"), c(a["address2"]).alias("line2"),
                    c(a["city"]).alias("city"), state.alias("state"),
                    country_fix(a["country"]).alias("country"),
                    c(a["zip"]).alias("pincode"), c(a["phone"]).alias("phone"),
                    F.col("shopify_email").alias("email"),
                    F.col("customer_name").alias("link_name")))


# Columns of a planned address and those of the ERP's address table.
ADDRESS_COLUMNS = {"line1": "address_line1", "line2": "address_line2", "city": "city", "state": "state",
                   "country": "country", "pincode": "pincode", "phone": "phone"}


def address_upsert(rows: DataFrame, erp_customers: DataFrame, erp_addresses: DataFrame) -> DataFrame:
    """Shipping addresses of ERP customers that are new or differ from the ERP's latest one.

    ``rows`` are customer rows; also returns the address title and e-mail that
    a written address carries.
    """
    known = (erp_customers.where(F.col("shopify_customer_id").isNotNull())
             .groupBy("shopify_customer_id").agg(F.min("name").alias("customer")))
    order = F.struct(F.coalesce(-F.unix_micros("modified"), F.lit(2**63 - 1)).alias("m"), F.col("name").alias("n"))
    stored = [F.coalesce(strip_ws(F.col(c)), F.lit("")).alias(c) for c in ADDRESS_COLUMNS.values()]
    latest = (erp_addresses.where((F.col("address_type") == ADDRESS_TYPE) & F.col("customer").isNotNull())
              .groupBy("customer").agg(F.min_by(F.struct("name", *stored), order).alias("erp")))
    found = addresses(rows).join(known, "shopify_customer_id").join(latest, "customer", "left")
    same = F.struct(*ADDRESS_COLUMNS) == F.struct(*[F.col(f"erp.{c}").alias(p) for p, c in ADDRESS_COLUMNS.items()])
    return found.where(F.col("erp").isNull() | ~same).select(
        "shopify_customer_id", "customer", F.when(F.col("erp").isNull(), "insert").otherwise("update").alias("action"),
        F.col("erp.name").alias("address_name"), *ADDRESS_COLUMNS, "address_title", "email")


def new_customer_name() -> Column:
    """ERP key of a customer created by a load, from the shop's id: customers with one name keep keys of their own."""
    return F.concat(F.lit("CUST-"), F.upper(F.substring(F.sha2("shopify_customer_id", 256), 1, 16)))


def address_rows(planned: DataFrame) -> DataFrame:
    """Rows of the ERP's address table; an updated address keeps its name and counts as the latest."""
    new = F.concat(F.lit("ADDR-"), F.upper(F.substring(F.sha2("shopify_customer_id", 256), 1, 16)))
    return planned.select(
        F.coalesce("address_name", new).alias("name"), "address_title", "customer", F.lit(ADDRESS_TYPE).alias("address_type"),
        *[F.col(p).alias(c) for p, c in ADDRESS_COLUMNS.items()], F.col("email").alias("email_id"),
        F.current_timestamp().alias("modified"))


def country_counts(customers: DataFrame) -> DataFrame:
    raw = F.col("defaultAddress.country")
    return (customers.groupBy(raw.alias("raw")).agg(F.count(F.lit(1)).alias("n"))
            .select("raw", country_fix(F.col("raw")).alias("country"), "n"))


def customer_sync_plan(cur: DataFrame, orders: DataFrame, erp_customers: DataFrame) -> DataFrame:
    """New customers with at least one order, with whether an address row is written."""
    with_orders = customers_with_orders(cur, orders).select(F.col("customer_id").alias("_cid"))
    rows = customer_rows(cur).join(with_orders, F.col("shopify_customer_id") == F.col("_cid"),
                                   "left_semi")
    return new_customers(rows, erp_customers).withColumn("has_address", has_address())


def has_address() -> Column:
    """The default address exists and its first line is not blank."""
    a = F.col("_address")
    return a.isNotNull() & (F.coalesce(strip_ws(a["address1"]), F.lit("")) != "")


def customer_stats(cur: DataFrame, orders: DataFrame, erp_customers: DataFrame) -> DataFrame:
    """Counters of one customer load, from one pass over the customers in scope.

    Customers with orders are marked existing by a left join on the ERP ids;
    a new customer is exactly one the load creates, so all four counters come
    from the same rows.
    """
    with_orders = customers_with_orders(cur, orders).select(F.col("customer_id").alias("_cid"))
    rows = customer_rows(cur).join(with_orders, F.col("shopify_customer_id") == F.col("_cid"),
                                   "left_semi")
    existing = (erp_customers.where(F.col("shopify_customer_id").isNotNull())
                .groupBy(F.col("shopify_customer_id").alias("_id"))
                .agg(F.lit(True).alias("_existing")))
    marked = rows.join(existing, F.col("shopify_customer_id") == F.col("_id"), "left")
    is_new = F.col("_existing").isNull()
    return tally(marked, {
        ("seen",): F.lit(1),
        ("skipped_existing",): hit(~is_new),
        ("created",): hit(is_new),
        ("address_created",): hit(is_new & has_address()),
    })


def customer_current_merge(customers: DataFrame) -> DataFrame:
    """Current customer table from all snapshots (latest wins), in one aggregation."""
    distinct = F.count_distinct(F.struct(*[F.col(c) for c in customers.columns]))
    cur = current_version(customers, "id", ["state"], {"n_snapshots": F.count(F.lit(1)),
                                                        "n_distinct": distinct})
    return cur.select(F.col("id").alias("customer_id"), "landed_at",
                      F.lower(clean(F.col("email"))).alias("email"),
                      F.upper(F.col("state")).alias("state"),
                      F.col("n_snapshots").cast("bigint").alias("n_snapshots"),
                      F.col("n_distinct").cast("bigint").alias("n_distinct"))
