"""Reports over the ERP gift and contact snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyre.operators import events as E
from gyre.operators import quality as Q
from gyre.sources import read_table


def event_props(spark: SparkSession, root: str) -> DataFrame:
    """Fields of event properties per event type, and events whose properties can't be read."""
    return E.event_props(spark.read.parquet(f"{root}/events.parquet"))


def state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Loaded gift and contact totals."""
    return Q.state_summary(read_table(spark, root, "erp_donations"), read_table(spark, root, "erp_contacts"))


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the donation target rules."""
    return Q.constraint_report(read_table(spark, root, "erp_donations"),
                               read_table(spark, root, "erp_contacts"))
