"""Plans over membership and pledge pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyre.operators import members as M
from gyre.sources import read_table


def _members(spark: SparkSession, root: str) -> DataFrame:
    return M.member_rows(read_table(spark, root, "member_pages"))


def _emails(spark: SparkSession, root: str, members: DataFrame) -> DataFrame:
    return M.member_email(members, M.pledge_emails(read_table(spark, root, "pledge_pages")))


def member_rows(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per member with side-loaded e-mail and tier titles."""
    return _members(spark, root).select(*M.MEMBER_ROW_COLUMNS)


def pledge_emails(spark: SparkSession, root: str) -> DataFrame:
    """E-mail per membership user from pledge pages (last seen wins)."""
    return M.pledge_emails(read_table(spark, root, "pledge_pages"))


def member_email(spark: SparkSession, root: str) -> DataFrame:
    """Best e-mail per member and where it came from."""
    return _emails(spark, root, _members(spark, root))


def member_gifts(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime and latest monthly gift rows per member."""
    return M.member_gifts(_members(spark, root)).select(*M.MEMBER_GIFT_COLUMNS)


def member_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contact row per gated member with the existing ERP contact, if any."""
    members = _members(spark, root)
    return M.member_contacts(members, _emails(spark, root, members),
                             read_table(spark, root, "erp_contacts"))


def member_gate(spark: SparkSession, root: str) -> DataFrame:
    """Members by status and by which gifts they yield."""
    return M.member_gate(_members(spark, root))


def tier_membership(spark: SparkSession, root: str) -> DataFrame:
    """Members and amount per membership tier."""
    return M.tier_membership(read_table(spark, root, "member_pages"), _members(spark, root))
