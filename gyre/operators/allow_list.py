"""Gift allow-list: which store products count as gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_GID_PREFIX = "gid://shopify/Product/"


def gift_gids(gift_products: DataFrame) -> DataFrame:
    """(gid, recurring) of the allow-list."""
    return gift_products.select(
        F.concat(F.lit(PRODUCT_GID_PREFIX), F.col("product_id")).alias("gid"),
        F.coalesce(F.col("recurring"), F.lit(False)).alias("recurring"))


def flag_gift_lines(headers: DataFrame, gift_products: DataFrame, lines_col: str = "lines") -> DataFrame:
    """Add ``is_gift`` and ``recurring`` to every element of the ``lines`` array.

    The list becomes one map value that Spark computes when the plan runs and
    looks products up in, so orders are neither joined nor shuffled, whatever
    the list's length.
    """
    gids = gift_gids(gift_products).where(F.col("gid").isNotNull()).groupBy("gid").agg(F.max("recurring").alias("recurring"))
    entries = gids.agg(F.map_from_entries(F.collect_list(F.struct("gid", "recurring"))).alias("gifts"))
    recurring = lambda x: F.try_element_at(F.col("_gifts"), x["node"]["product"]["id"])
    flagged = F.transform(F.col(lines_col), lambda x: x.withField("recurring", recurring(x)).withField("is_gift", recurring(x).isNotNull()))
    return headers.withColumn("_gifts", entries.scalar()).withColumn(lines_col, flagged).drop("_gifts")
