"""The list price that was valid when a line was ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gyre.functions import lenient_decimal, parse_instant

PRICE_COLUMNS = ["order_id", "line_pos", "variant_id", "rate", "list_price", "discount", "version_landed_at", "in_time"]


def price_versions(products: DataFrame) -> DataFrame:
    """(variant_id, landed_at, price) of every landed copy of a product; of copies landed together one counts."""
    nodes = products.select("landed_at", "status", F.explode("variants.edges.node").alias("v")).where("v.id is not null")
    first = F.struct("status", lenient_decimal(F.col("v.price")).alias("price"))
    return nodes.groupBy(F.col("v.id").alias("variant_id"), "landed_at").agg(F.min(first)["price"].alias("price"))


def _month(c: Column) -> Column:
    return F.date_trunc("month", c)


def price_at_order(lines: DataFrame, products: DataFrame) -> DataFrame:
    """List price of each order line's variant when it was ordered, and the discount given on it.

    ``lines`` are order lines with a variant. The last version landed by then
    counts, or the first one where all landed later. Versions are split by
    month: a line is joined with those of its own month, and with one version
    for each other month, so a variant landed ever so often is never gathered whole.
    """
    version = F.struct("landed_at", "price")
    versions = price_versions(products)
    months = versions.groupBy("variant_id", _month(F.col("landed_at")).alias("month")).agg(
        F.collect_list(version).alias("within"), F.max(version).alias("last"), F.min(version).alias("first"))
    others = months.groupBy("variant_id").agg(F.collect_list("last").alias("lasts"), F.min("first").alias("first"))
    ordered = parse_instant(F.col("processed_at"))
    found = (lines.withColumn("ordered", ordered).withColumn("month", _month(F.col("ordered")))
             .join(months.select("variant_id", "month", "within"), ["variant_id", "month"], "left").join(others, "variant_id", "left"))

    def latest(versions: str) -> Column:
        return F.array_max(F.filter(versions, lambda x: x["landed_at"] <= F.col("ordered")))

    valid = F.when(F.col("ordered").isNotNull(), F.coalesce(latest("within"), latest("lasts"), F.col("first")))
    found = found.withColumn("valid", valid).withColumn("list_price", F.col("valid.price"))
    return found.withColumn("version_landed_at", F.col("valid.landed_at")).withColumn(
        "discount", (F.col("list_price") - F.col("rate")).cast("decimal(38,6)")).withColumn(
        "in_time", F.coalesce(F.col("version_landed_at") <= F.col("ordered"), F.lit(False))).select(*PRICE_COLUMNS)
