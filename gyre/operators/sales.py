"""Sales-order backfill: merchandise lines of paid orders resolved to ERP items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gyre.functions import is_iso_timestamp, optional_decimal
from gyre.operators.counters import hit, tally
from gyre.operators.orders import order_lines

# Statuses the backfill loads (exact, case-sensitive).
BACKFILL_STATUSES = ("PAID", "PARTIALLY_PAID")
GUEST_CUSTOMER = "Shopify Guest"
AMOUNT = "decimal(38,6)"
# Date stamps inside error texts, replaced so that patterns group together.
ERROR_DATE = r"(?<![\p{L}\p{N}_])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\p{L}\p{N}_])"
ERROR_TEXT_MAX = 160


def paid_headers(headers: DataFrame) -> DataFrame:
    return headers.where(F.col("status").isin(*BACKFILL_STATUSES))


def resolve_lines(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Item code per line: variant id first, product id second ('' never matches).

    Two separate equi-joins (an OR condition would plan as a nested loop);
    the lookup is catalog-sized, so the planner broadcasts it when it fits.
    Lines without an id are keyed by their order, so that a join that shuffles
    spreads them over all tasks.
    """
    none = F.concat(F.lit("none:"), "order_id")
    variant, product = (F.when(F.col(c) != "", F.col(c)).otherwise(none) for c in ("variant_id", "product_id"))
    by_variant = lookup.where(F.col("kind") == "variant").select(
        F.col("source_id").alias("_vid"), F.col("item_code").alias("_vcode"))
    by_product = lookup.where(F.col("kind") == "product").select(
        F.col("source_id").alias("_pid"), F.col("item_code").alias("_pcode"))
    j = (lines.join(by_variant, variant == F.col("_vid"), "left")
         .join(by_product, product == F.col("_pid"), "left"))
    code = F.coalesce(F.col("_vcode"), F.col("_pcode"))
    return j.withColumn("item_code", code).withColumn("resolved", code.isNotNull()) \
        .drop("_vid", "_vcode", "_pid", "_pcode")


def sales_order_lines(headers: DataFrame, lookup: DataFrame) -> DataFrame:
    lines = order_lines(paid_headers(headers)).where(~F.col("is_gift"))
    return resolve_lines(lines, lookup).select(
        "order_id", "line_pos", "item_code", "resolved", F.col("quantity").alias("qty"), "rate",
        "line_total")


def _customer_names(erp_customers: DataFrame) -> DataFrame:
    return (erp_customers.where(F.col("shopify_customer_id").isNotNull())
            .groupBy(F.col("shopify_customer_id").alias("_cid"))
            .agg(F.min("name").alias("_customer")))


def sales_orders(headers: DataFrame, lookup: DataFrame, erp_customers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One sales order per paid order with at least one resolved merchandise line.

    ``keep`` adds ``customer_id``, or ``known``: whether a customer was found.

    One pipeline: the header columns ride on each exploded line, so the
    resolved lines are summed per order without reading the orders twice.
    Guest orders (no customer id) join on a per-order key that matches no
    customer, so the null key never piles onto one shuffle partition.
    """
    paid = paid_headers(headers).select(
        "*",
        F.col("order_name").alias("shopify_order_name"),
        F.col("customer.id").alias("customer_id"),
        F.coalesce(F.substring("processed_at", 1, 10), F.substring("created_at", 1, 10), F.lit(""))
        .alias("transaction_date"),
        F.coalesce(F.nullif(F.col("totalPriceSet.shopMoney.currencyCode"), F.lit("")),
                   F.nullif(F.col("currency_code"), F.lit("")), F.lit("CAD")).alias("order_currency"))
    header_cols = ["shopify_order_name", "customer_id", "transaction_date", "order_currency"]
    lines = order_lines(paid, keep=header_cols).where(~F.col("is_gift"))
    orders = (resolve_lines(lines, lookup).where(F.col("resolved"))
              .groupBy("order_id", *header_cols)
              .agg(F.count(F.lit(1)).alias("n_items"),
                   F.sum("line_total").cast(AMOUNT).alias("total_amount")))
    names = _customer_names(erp_customers)
    key = F.when(F.col("customer_id").isNotNull(), F.col("customer_id")).otherwise(
        F.concat(F.lit("\u0000"), F.col("order_id")))
    named = (orders.join(names, key == F.col("_cid"), "left")
             .withColumn("customer", F.coalesce(F.col("_customer"), F.lit(GUEST_CUSTOMER))).withColumn("known", F.col("_customer").isNotNull()))
    return named.select(F.col("order_id").alias("shopify_order_id"), "shopify_order_name", "customer",
                        "transaction_date", F.col("order_currency").alias("currency"),
                        "n_items", "total_amount", *(keep or []))


def sales_order_reconciliation(headers: DataFrame, sales: DataFrame, erp_sales_orders: DataFrame) -> DataFrame:
    """Written sales orders against those of the shop (``sales``): what is wrong with each, and which can get a payment.

    All sides are stacked and summed by the order's id in one aggregation.
    Cancelled sales orders don't count.
    """
    kinds = {"known": "boolean", "shop_status": "string", "shop_amount": AMOUNT, "shop_currency": "string",
             "written": "double", "written_currency": "string", "docstatus": "int", "n": "bigint"}

    def side(df: DataFrame, key: str, **values: Column) -> DataFrame:
        return df.select(F.col(key).alias("shopify_order_id"), *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in kinds.items()])

    rows = (side(headers, "order_id", known=F.lit(True), shop_status=F.col("status"))
            .unionByName(side(sales, "shopify_order_id", shop_amount=F.col("total_amount"), shop_currency=F.upper("currency")))
            .unionByName(side(erp_sales_orders.where("docstatus <> 2"), "shopify_order_id", written=F.col("grand_total"),
                              written_currency=F.upper("currency"), docstatus=F.col("docstatus"), n=F.lit(1))))
    found = rows.groupBy("shopify_order_id").agg(
        (F.count("known") > 0).alias("known"), F.max("shop_status").alias("shop_status"), F.max("shop_amount").alias("shop_amount"),
        F.max("shop_currency").alias("shop_currency"), F.sum("written").alias("written_amount"), F.max("written_currency").alias("written_currency"),
        F.max("docstatus").alias("docstatus"), F.count("n").alias("n_written")).where("n_written > 0 or shop_amount is not null")
    apart = F.abs(F.col("shop_amount").cast("double") - F.col("written_amount")) > 0.005
    status = (F.when(F.col("n_written") == 0, "missing").when(~F.col("known"), "unknown")
              .when(~F.coalesce(F.col("shop_status").isin(*BACKFILL_STATUSES), F.lit(False)), "not_collected")
              .when(F.col("shop_amount").isNull(), "no_items").when(F.col("n_written") > 1, "duplicate")
              .when(apart | ~F.col("shop_currency").eqNullSafe(F.col("written_currency")), "changed").otherwise("ok"))
    payable = (F.col("status") == "ok") & (F.col("docstatus") == 1) & (F.col("shop_status") == "PAID")
    return found.withColumn("status", status).select("shopify_order_id", "status", "shop_amount", "written_amount", "n_written",
                                                     F.coalesce(payable, F.lit(False)).alias("payable"))


def collection_sales(products: DataFrame, headers: DataFrame) -> DataFrame:
    """Products of each storefront collection, and the merchandise sold of them.

    ``products`` are current ones of any status. Lines are summed per product
    and order before they meet the collections.
    """
    node = F.col("c.node")
    members = products.select("product_id", "status", F.explode("collections").alias("c")).where(node["handle"] != "").groupBy(
        node["handle"].alias("handle"), "product_id").agg(F.min(node["title"]).alias("title"), F.max("status").alias("status"))
    about = members.groupBy("handle").agg(F.min("title").alias("title"), F.count("*").alias("n_products"), F.count_if(F.col("status") == "ACTIVE").alias("n_active"))
    sold = order_lines(paid_headers(headers)).where("not is_gift and product_id <> ''").groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("line_total").alias("amount"))
    sales = members.join(sold, "product_id").groupBy("handle").agg(
        F.count_distinct("order_id").alias("n_orders"), *[F.sum(c).cast(AMOUNT).alias(c) for c in ("quantity", "amount")])
    zero = [F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in (("n_orders", "bigint"), ("quantity", AMOUNT), ("amount", AMOUNT))]
    return about.join(sales, "handle", "left").select("handle", "title", "n_products", "n_active", *zero)


def not_yet_written(sales: DataFrame, erp_sales_orders: DataFrame) -> DataFrame:
    done = erp_sales_orders.select(F.col("shopify_order_id").alias("_done")).where(
        F.col("_done").isNotNull())
    return sales.join(done, sales.shopify_order_id == done._done, "left_anti")


def sales_by_year(sales: DataFrame) -> DataFrame:
    return (sales.groupBy(F.substring("transaction_date", 1, 4).alias("year"), "currency")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").cast(AMOUNT).alias("amount"),
                 F.count(F.when(F.col("customer") == GUEST_CUSTOMER, 1)).alias("n_guest")))


def backfill_outcomes(headers: DataFrame, lookup: DataFrame, erp_customers: DataFrame,
                      erp_sales_orders: DataFrame) -> DataFrame:
    """Action of each current order in a backfill run (one action per order).

    One pipeline: every order keeps one row per merchandise line (or one
    empty row when it has none), lines are resolved, then counted per order.
    """
    merch = F.filter("lines", lambda x: ~x["is_gift"])
    rows = headers.select("order_id", "status", F.explode_outer(merch).alias("l"))
    lines = rows.select("order_id", "status", (F.col("l").isNotNull()).alias("_is_line"),
                        F.coalesce(F.col("l.node.product.id"), F.lit("")).alias("product_id"),
                        F.col("l.node.variant.id").alias("variant_id"))
    per_order = (resolve_lines(lines, lookup)
                 .groupBy("order_id", "status")
                 .agg(F.count(F.when(F.col("_is_line"), 1)).alias("_shop_lines"),
                      F.count(F.when(F.col("_is_line") & F.col("resolved"), 1)).alias("_resolved")))
    done = erp_sales_orders.select(F.col("shopify_order_id").alias("_done")).where(
        F.col("_done").isNotNull()).distinct()
    h = per_order.join(done, F.col("order_id") == F.col("_done"), "left")
    action = (F.when(~F.coalesce(F.col("status").isin(*BACKFILL_STATUSES), F.lit(False)),
                     F.lit("skipped_unpaid"))
              .when(F.col("_done").isNotNull(), F.lit("skipped_existing"))
              .when(F.col("_shop_lines") == 0, F.lit("skipped_gift_only"))
              .when(F.col("_resolved") == 0, F.lit("skipped_no_item"))
              .otherwise(F.lit("created")))
    return h.select("order_id", action.alias("action"))


BACKFILL_ACTIONS = ["seen", "skipped_unpaid", "skipped_existing", "skipped_gift_only",
                    "skipped_no_item", "created"]


def backfill_stats(outcomes: DataFrame) -> DataFrame:
    """Counters of a backfill run from one pass over the per-order actions."""
    sums = {("seen",): F.lit(1)}
    sums.update({(a,): hit(F.col("action") == a) for a in BACKFILL_ACTIONS if a != "seen"})
    return tally(outcomes, sums)


def backfill_errors(headers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Error text per line or order a backfill run cannot write.

    Paid orders only: unresolvable merchandise lines, unreadable line amounts
    and unreadable processedAt values, each as the message the run records.
    One pipeline: each paid order is exploded once (one empty row when it has
    no lines), merchandise lines are resolved, and every row yields its errors.
    """
    paid = paid_headers(headers)
    rows = paid.select("order_id", "processed_at", "created_at",
                       F.posexplode_outer("lines").alias("pos", "l"))
    is_merch = F.col("l").isNotNull() & ~F.coalesce(F.col("l.is_gift"), F.lit(False))
    lines = rows.select(
        "order_id", "processed_at", "created_at", "pos", is_merch.alias("_merch"),
        F.col("l.node.discountedTotalSet.shopMoney.amount").alias("_raw_amount"),
        (F.col("l").isNotNull()).alias("_is_line"),
        F.when(is_merch, F.coalesce(F.col("l.node.product.id"), F.lit(""))).otherwise(F.lit(""))
        .alias("product_id"),
        F.when(is_merch, F.col("l.node.variant.id")).alias("variant_id"))
    day = F.coalesce(F.substring("processed_at", 1, 10), F.lit(""))
    # Line messages of the item check date the order by processedAt, else createdAt.
    line_day = F.coalesce(F.substring(F.coalesce("processed_at", "created_at"), 1, 10), F.lit(""))
    errors = F.array_compact(F.array(
        F.when(F.col("_merch") & ~F.col("resolved"),
               F.concat(F.lit("sales order of "), line_day, F.lit(": no item for product '"),
                        F.col("product_id"), F.lit("'"))),
        F.when(F.col("_is_line") & optional_decimal(F.col("_raw_amount")).isNull(),
               F.concat(F.lit("sales order of "), day, F.lit(": line amount is not a number"))),
        F.when((F.col("pos").isNull() | (F.col("pos") == 0))
               & ~F.coalesce(is_iso_timestamp(F.col("processed_at")), F.lit(False)),
               F.concat(F.lit("sales order: invalid transaction date '"),
                        F.coalesce(F.col("processed_at"), F.lit("")), F.lit("'")))))
    return (resolve_lines(lines, lookup)
            .select("order_id", F.explode(errors).alias("error")))


def error_patterns(log: DataFrame, top: int = 15) -> DataFrame:
    """Most frequent error patterns of each run: dates replaced by DATE, cut to 160 characters.

    ``log`` has run, seq (place in the run's log) and error. Ties go to the
    pattern that came first in the run.
    """
    pattern = F.substring(F.regexp_replace("error", ERROR_DATE, "DATE"), 1, ERROR_TEXT_MAX)
    found = log.groupBy("run", pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first"))
    rank = F.row_number().over(Window.partitionBy("run").orderBy(F.desc("n"), "first", "pattern"))
    return found.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).select("run", "pattern", "n", "rank")
