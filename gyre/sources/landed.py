"""Scans of landed tables.

Landed tables are Parquet, one folder (or file) per table under a root path;
raw JSON pages from the source APIs can be unwrapped into the same shape with
:func:`read_json_pages`. Every read uses an explicit schema so that a page
with a missing or extra field never changes the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.sources.schemas import SCHEMAS, schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed or snapshot table by name with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_landed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table of the given kind from an explicit path (file or folder)."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


#: Partition column of a landing table: the day on which its rows landed.
LANDING_DAY = "landing_day"


def _day(micros: Column) -> Column:
    return F.date_from_unix_date(F.floor(micros / (24 * 3600 * 10**6)))


def land(docs: DataFrame, path: str) -> None:
    """Append documents to a landing table, partitioned by the day (UTC) of their ``landed_at``."""
    day = _day(F.unix_micros("landed_at"))
    docs.withColumn(LANDING_DAY, day).hint("rebalance", LANDING_DAY).write.mode("append").partitionBy(LANDING_DAY).parquet(path)


def read_landing(spark: SparkSession, path: str, name: str, since: int | None = None) -> DataFrame:
    """Documents of a landing table; with ``since`` (microseconds) only from the partitions of that day and later ones.

    Rows without a landing time are always read.
    """
    docs = spark.read.schema(f"{SCHEMAS[name]}, {LANDING_DAY} date").parquet(path)
    if since is not None:
        docs = docs.where((F.col(LANDING_DAY) >= _day(F.lit(since))) | F.col(LANDING_DAY).isNull())
    return docs.drop(LANDING_DAY)


# Connection name of each document kind inside a page's "data" object.
PAGE_CONNECTIONS = {
    "shop_orders": "orders",
    "shop_products": "products",
    "shop_customers": "customers",
    "shop_collections": "collections",
}


CORRUPT_COLUMN = "_corrupt_record"


def _page_reader(spark: SparkSession, name: str, landed_at_col: str, with_corrupt: bool):
    node_schema = schema(name)
    conn = PAGE_CONNECTIONS[name]
    node_fields = [f for f in node_schema.fields if f.name != landed_at_col]
    node_ddl = ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in node_fields)
    page_ddl = (f"data struct<`{conn}`:struct<edges:array<struct<node:struct<{node_ddl}>>>>>, "
                f"{landed_at_col} timestamp")
    reader = spark.read.option("mode", "PERMISSIVE")
    if with_corrupt:
        page_ddl += f", {CORRUPT_COLUMN} string"
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    return reader.schema(page_ddl), conn, node_schema


def _nodes(pages: DataFrame, conn: str, node_schema, landed_at_col: str) -> DataFrame:
    return (pages
            .select(F.explode(F.col(f"data.{conn}.edges")).alias("e"), landed_at_col)
            .where(F.col("e.node").isNotNull())
            .select("e.node.*", landed_at_col)
            .select(*[f.name for f in node_schema.fields]))


def read_json_pages(spark: SparkSession, path: str, name: str,
                    landed_at_col: str = "landed_at") -> DataFrame:
    """Unwrap raw API page files (``{"data": {"<conn>": {"edges": [{"node": …}]}}}``).

    One output row per non-null node, typed with the table schema; pages
    that cannot be parsed are dropped here (callers that need them read with
    :func:`read_json_pages_with_rejects`).
    """
    reader, conn, node_schema = _page_reader(spark, name, landed_at_col, with_corrupt=False)
    return _nodes(reader.json(path), conn, node_schema, landed_at_col)


def read_json_pages_with_rejects(spark: SparkSession, path: str, name: str,
                                 landed_at_col: str = "landed_at") -> tuple[DataFrame, DataFrame]:
    """Nodes as :func:`read_json_pages` gives them, and the page lines that could not be parsed.

    Rejects are (file, text, reason, landed_at) rows, so a truncated or
    corrupted page is kept for replay instead of silently lost; the good
    pages go on.
    """
    reader, conn, node_schema = _page_reader(spark, name, landed_at_col, with_corrupt=True)
    pages = reader.json(path)
    corrupt = F.col(CORRUPT_COLUMN)
    nodes = _nodes(pages.where(corrupt.isNull()), conn, node_schema, landed_at_col)
    # landed_at (when the broken line still gives it) also makes Spark parse
    # each line in full: a query of the corrupt column alone is refused on raw files.
    rejects = pages.where(corrupt.isNotNull()).select(
        F.col("_metadata.file_path").alias("file"), corrupt.alias("text"),
        F.lit("unreadable page").alias("reason"), F.col(landed_at_col).alias("landed_at"))
    return nodes, rejects
