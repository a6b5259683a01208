"""Reports over gifts: totals with subtotals, distinct donors from stored sketches, and runs of monthly giving."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gyre.functions import strip_ws
from gyre.functions.dates import leading_date
from gyre.operators.orders import instant_or_oldest

#: Columns of each level of the giving report, beside the currency.
GIVING_LEVELS = {"campaign_in_year": ["year", "source", "campaign"], "source_in_year": ["year", "source"], "year": ["year"],
                 "campaign": ["campaign"], "total": []}
RECEIPT_FIELDS = ["donor_name", "email", "address1", "city", "province", "postal_code", "country"]
#: Size of a stored sketch, as a power of two; its error is about 0.8 percent.
SKETCH = 14


def _donor(contact: Column) -> Column:
    """The contact, null when blank."""
    return F.when(strip_ws(contact) != "", contact)


def giving_report(donations: DataFrame) -> DataFrame:
    """Gifts, amount and distinct donors at each of GIVING_LEVELS, per currency.

    Gifts shrink to one row per donor and finest group before the levels are formed.
    """
    year = F.year(leading_date(F.col("donation_date"))).cast("bigint")
    columns = ["currency", "year", "source", "campaign"]
    fine = donations.withColumn("year", year).groupBy(*columns, _donor(F.col("contact")).alias("donor")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"))
    grouped = fine.groupingSets([["currency", *x] for x in GIVING_LEVELS.values()], *columns).agg(
        F.grouping_id(*columns).alias("absent"), F.sum("n").alias("n_gifts"), F.round(F.sum("amount"), 4).alias("amount"), F.count_distinct("donor").alias("donors"))
    absent = {sum(1 << (3 - i) for i, c in enumerate(columns) if i and c not in x): name for name, x in GIVING_LEVELS.items()}
    level = F.create_map(*[F.lit(x) for pair in absent.items() for x in pair])[F.col("absent").cast("int")]
    return grouped.select(level.alias("level"), *columns, "n_gifts", "amount", "donors")


def annual_receipts(gifts: DataFrame, persons: DataFrame) -> DataFrame:
    """What each person gave in a calendar year and currency, with name and address.

    ``gifts`` have ``contact_key``, ``processed_at``, ``order_id`` and RECEIPT_FIELDS
    beside the gift's own columns; ``persons`` say who is behind a contact.
    Name and address are those of the newest order.
    """
    year = F.year(leading_date(F.col("donation_date"))).cast("bigint")
    newest = F.struct(instant_or_oldest(F.col("processed_at")).alias("t"), F.col("order_id").alias("o"))
    dated = gifts.withColumn("year", year).where("year is not null")
    # Few rows are left per contact before they meet the persons.
    by_contact = dated.groupBy("contact_key", "year", "currency").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"), F.max(newest).alias("newest"), F.max_by(F.struct(*RECEIPT_FIELDS), newest).alias("donor"))
    found = by_contact.join(persons.select("contact_key", "person_id"), "contact_key").groupBy("person_id", "year", "currency").agg(
        F.sum("n").alias("n_gifts"), F.sum("amount").cast("decimal(38,6)").alias("amount"), F.max_by("donor", "newest").alias("donor"))
    return found.select("person_id", "year", "currency", "n_gifts", "amount", "donor.*")


def donor_sketches(donations: DataFrame) -> DataFrame:
    """A sketch of the donors of each campaign and month: (campaign, month, donors)."""
    found = donations.select("campaign", leading_date(F.col("donation_date")).alias("day"), _donor(F.col("contact")).alias("donor"))
    return found.where("day is not null and donor is not null").groupBy("campaign", F.trunc("day", "month").alias("month")).agg(
        F.hll_sketch_agg("donor", SKETCH).alias("donors"))


def donor_reach(sketches: DataFrame) -> DataFrame:
    """Distinct donors of each campaign per month, and in the twelve months up to it.

    There may be several sketches for a month, from several runs. A month's
    sketch also goes to the eleven months after it; only months with gifts are reported.
    """
    ahead = sketches.select("campaign", "donors", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead"), "month")
    own = F.when(F.col("ahead") == 0, F.col("donors"))
    found = ahead.groupBy("campaign", F.add_months("month", F.col("ahead")).alias("month")).agg(
        F.hll_union_agg(own).alias("own"), F.hll_union_agg("donors").alias("year"), F.count(own).alias("n")).where("n > 0")
    return found.select("campaign", F.date_format("month", "yyyy-MM").alias("month"), F.hll_sketch_estimate("own").alias("donors_month"),
                        F.hll_sketch_estimate("year").alias("donors_12_months"))


def recurring_streaks(gifts: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda months: months) -> DataFrame:
    """Unbroken runs of calendar months in which a donor gave, from recurring gifts with ``donor_key`` and ``donation_date``.

    ``lapsed`` marks a donor's last run when at least one whole month lies
    between it and the latest month of all gifts. ``keep`` stores the donors'
    months, so that finding the latest one doesn't repeat what led to them.
    """
    day = leading_date(F.col("donation_date"))
    months = gifts.select("donor_key", (F.year(day) * 12 + F.month(day) - 1).alias("at")).where("at is not null").groupBy("donor_key", "at").agg(F.count("*").alias("n"))
    months = keep(months)
    latest = months.agg(F.max("at")).scalar()
    run = F.col("at") - F.row_number().over(Window.partitionBy("donor_key").orderBy("at"))
    runs = months.withColumn("run", run).groupBy("donor_key", "run").agg(
        F.min("at").alias("a"), F.max("at").alias("b"), F.count("*").alias("n_months"), F.sum("n").alias("n_gifts"))
    last = F.max("b").over(Window.partitionBy("donor_key"))

    def month(c: str) -> Column:
        return F.date_format(F.make_date(F.floor(F.col(c) / 12).cast("int"), (F.col(c) % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")

    return runs.withColumn("last", last).select(
        "donor_key", month("a").alias("start_month"), month("b").alias("end_month"), "n_months", "n_gifts",
        ((F.col("b") == F.col("last")) & (latest - F.col("b") > 1)).alias("lapsed"))
