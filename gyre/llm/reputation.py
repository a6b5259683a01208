"""Filter pages by address rules and by the reputation of their host.

Pages that a rule judges are labelled outcomes for the others. A host's share
of blocked pages is shrunk towards that of its registered domain, which is
shrunk towards that of its suffix, and so on to all pages: each level is the
beta prior of the one below. How strongly a level pulls is estimated from how
much its members differ (empirical Bayes). A page is blocked when the lower
bound of its host's posterior lies above one half.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gyre.llm.common import stored

#: (host and path, blocked); a rule holds for the host and all its subdomains.
RULES = (("org/", False), ("example.org/es/", True), ("example.org/en/1", True), ("com/fr/", False), ("com/de/", True))
#: Second labels under which countries register domains, as in co.uk.
SECOND_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: Standard deviations between the posterior's mean and its lower bound.
CONFIDENCE = 1.64
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A to Z in lower case, and the path; both empty for a null url or one without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, bool]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``blocked``, or null."""
    found = F.lit(None).cast("struct<rule:string,blocked:boolean>")
    for rule, blocked in sorted(rules, key=lambda x: len(x[0])):
        name, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(blocked).alias("blocked"))).otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    labels = F.split(host, r"\.")
    second = F.get(labels, F.size(labels) - 2)
    country = (F.length(F.element_at(labels, -1)) == 2) & second.isin(*SECOND_LABELS)
    return F.when(country, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def public_suffix(domain: Column) -> Column:
    return F.when(F.instr(domain, ".") > 0, F.regexp_replace(domain, r"^[^.]*\.", "")).otherwise(domain)


def _strength(rate: Column, prior: Column, n: Column) -> Column:
    """Pages a prior counts for: high where members are as alike as chance allows (method of moments)."""
    chance = F.sum(prior * (1 - prior))
    spread = F.sum(n * (rate - prior) ** 2)
    excess = F.greatest(F.lit(1e-9), (spread - chance) / F.greatest(F.lit(1e-9), F.sum((n - 1) * prior * (1 - prior))))
    return F.least(F.lit(1000.0), F.greatest(F.lit(1.0), 1 / excess - 1))


def _shrunk(members: DataFrame, parent: DataFrame, above: str) -> DataFrame:
    """Add ``mean`` and ``pages`` (the posterior's mean and weight) to members (n, bad) of ``above``'s groups."""
    rated = members.join(parent.select(above, F.col("mean").alias("prior")), above)
    n = F.greatest(F.col("n"), F.lit(1))
    strength = rated.where("n > 0").agg(_strength(F.col("bad") / n, F.col("prior"), n)).first()[0] or 1.0
    weight = F.col("n") + strength
    return rated.select(*members.columns, ((F.col("bad") + strength * F.col("prior")) / weight).alias("mean"), weight.alias("pages"))


def host_reputation(labelled: DataFrame) -> DataFrame:
    """Reputation of each host in (host, blocked), where ``blocked`` is null for pages without a label.

    Returns host, ``mean`` and ``bound``: the mean and lower bound of the
    share of its pages that deserve blocking. Hosts without a labelled page
    take their domain's share, and with no label at all the share is one half.
    """
    counts = F.count("blocked").alias("n"), F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("bad")
    sums = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    hosts = stored(labelled.groupBy("host").agg(*counts).withColumn("domain", registered_domain(F.col("host"))), "hosts")
    domains = hosts.groupBy("domain").agg(*sums).withColumn("suffix", public_suffix(F.col("domain")))
    suffixes = domains.groupBy("suffix").agg(*sums).withColumn("all", F.lit(0))
    everything = suffixes.groupBy("all").agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("mean"))
    suffixes = _shrunk(suffixes, everything, "all")
    hosts = _shrunk(hosts, _shrunk(domains, suffixes, "suffix"), "domain")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("pages") + 1))
    return hosts.select("host", "mean", (F.col("mean") - CONFIDENCE * deviation).alias("bound"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, bool]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block each page, by the longest rule that fits its url, else by its host's reputation.

    Returns one row for each row of ``pages``: id, ``host``, ``path``,
    ``rule`` (null where none fits), ``verdict`` and ``reputation``, the
    host's lower bound. A url that is null or has no :// has an empty host and
    path; such pages are judged together, as one host. Other columns are not
    read. An empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = host_reputation(judged.select("host", F.col("found.blocked").alias("blocked")))
    blocked = F.coalesce("found.blocked", F.col("bound") > 0.5)
    return judged.join(hosts, "host").select(id_col, "host", "path", F.col("found.rule").alias("rule"),
                                             F.when(blocked, "block").otherwise("allow").alias("verdict"), F.col("bound").alias("reputation"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on all pages."""
    return judge_pages(spark.read.parquet(f"{root}/pages.parquet"))
