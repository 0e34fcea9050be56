"""Filtering web pages by rules for their urls, and else by their hosts' reputation.

A host's share of good pages is estimated from the pages whose outcome is
known. Few hosts have many of those, so each estimate is drawn towards that of
the registered domain, the domain's towards that of its suffix, and the
suffix's towards the whole: the prior of each level is a beta distribution
around the level above, as narrow as the groups on that level are alike.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.tables import labels, pages

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Names under a country's ending below which anyone can register a name, as in co.uk and com.cn.
SECOND_LEVEL = ("ac", "co", "com", "edu", "go", "gob", "gov", "mil", "ne", "net", "or", "org")

# A host stays if its share of good pages exceeds LEAST_GOOD with about 95 per cent certainty.
LEAST_GOOD = 0.5
DEVIATIONS = 1.645


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#`` in small letters, and the path up to ``?`` or ``#``.

    Both are empty for a null url and for one without ``://``.
    """
    whole = F.coalesce(url, F.lit(""))
    at = F.instr(whole, "://")
    rest = F.when(at > 0, F.substring(whole, at + 3, F.length(whole))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""

    def fit(rule: UrlRule) -> Column:
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        return F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))

    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*(fit(r) for r in longest_first), F.lit(None).cast("struct<rule:string,verdict:string>"))


def _levels(host: Column, second_level: Collection[str]) -> dict[str, Column]:
    """The suffix and the registered domain of a host, whatever its port. A numeric address is a domain of its own."""
    name = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), ":[0-9]*$", "")
    is_address = name.rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*)$")
    two_part = F.substring_index(name, ".", -2).rlike(rf"^({'|'.join(map(re.escape, second_level))})\.[a-z][a-z]$") & F.lit(bool(second_level))
    return {
        "suffix": F.when(is_address, "address").when(two_part, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1)),
        "domain": F.when(is_address, name).when(two_part, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2)),
    }


def _strength(groups: DataFrame) -> float:
    """How many pages a level's prior weighs, from the spread of its groups' shares beyond chance."""
    total, good, n, squares = groups.agg(
        F.sum("n"), F.sum("good"), F.count("*"), F.sum(F.col("good") * F.col("good") / F.col("n"))
    ).first()
    if not total or n < 2 or not 0 < good < total:
        return 10.0
    mean = good / total
    chance = mean * (1 - mean)
    spread = squares / total - mean**2
    between = max((spread - chance * n / total) / max(1 - n / total, 1e-9), 1e-6)
    return min(max(chance / between - 1, 1.0), 1000.0)


def host_reputations(outcomes: DataFrame, second_level: Collection[str] = SECOND_LEVEL) -> tuple[DataFrame, float]:
    """Estimates for every host with known outcomes, and the share of good pages overall.

    ``outcomes`` has ``host`` and ``good`` (0 or 1), one row per page. Returned
    are ``suffix``, ``domain``, ``host`` and the beta parameters ``alpha`` and
    ``beta`` of each; ``host`` is null for a domain's unknown hosts, and
    ``domain`` too for a suffix's unknown domains.
    """
    hosts = outcomes.groupBy("host").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    hosts = hosts.withColumns(_levels(F.col("host"), second_level))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n = suffixes.agg(F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    overall = (good + 1) / (n + 2)

    def drawn(groups: DataFrame, prior: Column, weight: float) -> DataFrame:
        alpha, beta = F.col("good") + weight * prior, F.col("n") - F.col("good") + weight * (1 - prior)
        return groups.withColumns({"alpha": alpha, "beta": beta})

    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    of_hosts, of_domains, of_suffixes = _strength(hosts), _strength(domains), _strength(suffixes)
    suffixes = drawn(suffixes, F.lit(overall), of_suffixes)
    domains = drawn(domains.join(suffixes.select("suffix", mean.alias("prior")), "suffix"), F.col("prior"), of_domains)
    hosts = drawn(hosts.join(domains.select("domain", mean.alias("prior")), "domain"), F.col("prior"), of_hosts)
    # A group that is not known itself has the prior its parent gives it.
    unknown = {"alpha": mean * of_hosts, "beta": (1 - mean) * of_hosts}
    columns = ["suffix", "domain", "host", "alpha", "beta"]
    none = F.lit(None).cast("string")
    levels = [
        hosts.select(columns),
        domains.withColumn("host", none).withColumns(unknown).select(columns),
        suffixes.withColumns({"domain": none, "host": none}).withColumns(unknown).select(columns),
    ]
    return levels[0].union(levels[1]).union(levels[2]), overall


def judge_pages(
    pages_: DataFrame, outcomes: DataFrame, rules: tuple[UrlRule, ...] = RULES, second_level: Collection[str] = SECOND_LEVEL
) -> DataFrame:
    """A verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``least_good``.

    The longest fitting rule decides. Without one, a page is allowed if the
    lower bound of its host's share of good pages, ``least_good``, is at least
    ``LEAST_GOOD``. ``outcomes`` (``page_id``, ``good``) names the pages whose
    outcome is known; null outcomes are left out. Pages without a host are
    judged like those of an unknown suffix. Repeated pages are each returned,
    and other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages_.select("page_id", host.alias("host"), path.alias("path"))
    known = outcomes.select("page_id", F.col("good").cast("int").alias("good")).filter("good is not null")
    known = urls.select("page_id", "host").join(known.dropDuplicates(["page_id"]), "page_id").select("host", "good")
    reputations, overall = host_reputations(known, second_level)

    estimate = F.struct("alpha", "beta")
    by_host = reputations.filter("host is not null").select("host", estimate.alias("of_host"))
    by_domain = reputations.filter("host is null and domain is not null").select("domain", estimate.alias("of_domain"))
    by_suffix = reputations.filter("domain is null").select("suffix", estimate.alias("of_suffix"))
    # Reputations are joined to the distinct hosts first; the pages then need one join.
    hosts = urls.select("host").distinct().withColumns(_levels(F.col("host"), second_level))
    hosts = hosts.join(by_host, "host", "left").join(by_domain, "domain", "left").join(by_suffix, "suffix", "left")
    whole = F.struct(F.lit(10 * overall).alias("alpha"), F.lit(10 * (1 - overall)).alias("beta"))
    hosts = hosts.select("host", F.coalesce("of_host", "of_domain", "of_suffix", whole).alias("e"))
    a, b = F.col("e.alpha"), F.col("e.beta")
    deviation = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    hosts = hosts.select("host", F.greatest(a / (a + b) - DEVIATIONS * deviation, F.lit(0.0)).alias("least_good"))

    by_reputation = F.when(F.col("least_good") >= LEAST_GOOD, ALLOW).otherwise(BLOCK)
    judged = urls.join(hosts, "host", "left").withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", by_reputation).alias("verdict"),
        "least_good",
    )


def page_outcomes(pages_: DataFrame, marks: DataFrame) -> DataFrame:
    """Known outcomes of pages: the quality mark of the document whose number stands in the page's path."""
    _, path = host_and_path(F.col("url"))
    number = F.regexp_extract(path, r"/([0-9]{1,18})(?:[/.]|$)", 1)
    numbered = pages_.select("page_id", F.when(number != "", number.cast("long")).alias("doc_id"))
    return numbered.join(marks.select("doc_id", F.col("quality").alias("good")), "doc_id").select("page_id", "good")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored page judged by the rules and by its host's labelled documents."""
    urls = pages(spark, data_dir).select("page_id", "url")
    return judge_pages(urls, page_outcomes(urls, labels(spark, data_dir)))
