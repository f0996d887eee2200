"""Allow or block urls by rules and, where no rule fits, by the reputation of their host.

Some pages have a known outcome, good or bad. A host's share of good pages is
shrunk towards that of its registered domain, that one's towards its suffix, and
that towards all pages: each level is a beta-binomial distribution whose spread is
estimated from the level's own groups (empirical Bayes). A host with few outcomes
thus counts as its relatives do, and one with many speaks for itself. It is
allowed if the lower bound of its good share reaches a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Common suffixes of several parts under which domains are registered.
SUFFIXES = tuple(
    f"{kind}.{country}" for country, kinds in {
        "uk": "ac co gov ltd me net nhs org plc sch", "au": "asn com edu gov id net org", "nz": "ac co geek govt net org school",
        "jp": "ac ad co ed go gr lg ne or", "kr": "ac co go ne or re", "in": "ac co edu firm gen gov ind net org res",
        "br": "com edu gov net org", "za": "ac co gov net org web", "cn": "ac com edu gov net org", "tw": "com edu gov idv net org",
        "hk": "com edu gov idv net org", "sg": "com edu gov net org", "my": "com edu gov net org", "mx": "com edu gob net org",
        "ar": "com edu gob net org", "co": "com edu gov net org", "tr": "com edu gov net org", "ua": "com edu gov net org",
        "il": "ac co gov net org", "id": "ac co go or web", "th": "ac co go in or", "pl": "com edu gov net org",
    }.items() for kind in kinds.split()
)
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: str) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(rules: Sequence[str], host: str, path: str) -> Column:
    """The longest rule such as ``example.com/en/`` that covers a host, its subdomains and a path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        inside = (F.col(host) == domain) | F.col(host).endswith("." + domain)
        found = F.when(inside & F.col(path).startswith(slash + rest), rule).otherwise(found)
    return found


def registered(host: str, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """Registered domain and suffix of a host: the longest of ``suffixes`` that fits, else the last part, and one part more."""
    domain, suffix = F.substring_index(host, ".", -2), F.substring_index(host, ".", -1)
    for parts in sorted({s.count(".") + 1 for s in suffixes}):
        last = F.substring_index(host, ".", -parts)
        fits = last.isin([s for s in suffixes if s.count(".") + 1 == parts])
        domain, suffix = F.when(fits, F.substring_index(host, ".", -parts - 1)).otherwise(domain), F.when(fits, last).otherwise(suffix)
    return domain, suffix


def without_port(host: str) -> Column:
    """A host without the user name before it and the port behind it: one site whatever the port."""
    return F.regexp_replace(host, r"^.*@|:[0-9]*$", "")


def _shrunk(groups: DataFrame, parent: str) -> DataFrame:
    """Replace each group's counts by its posterior: ``good`` and ``bad`` with the prior added, and ``share``.

    ``parent`` holds the share of the group above. How much groups differ beyond
    chance gives the weight of the prior, in pages; it is one number per level.
    """
    n, share, p = F.col("good") + F.col("bad"), F.col("good") / (F.col("good") + F.col("bad")), F.col(parent)
    chance = p * (1 - p)
    spread = groups.where(n > 0).agg(
        F.sum(n * (share - p) ** 2 - chance).alias("excess"), F.sum((n - 1) * chance).alias("scale")
    ).first()
    alike = (spread["excess"] or 0) / spread["scale"] if spread["scale"] else 0
    weight = 1 / min(max(alike, 1e-3), 0.9) - 1
    good, bad = F.col("good") + weight * p, F.col("bad") + weight * (1 - p)
    return groups.select(
        *[c for c in groups.columns if c not in ("good", "bad", parent)],
        good.alias("good"), bad.alias("bad"), (good / (good + bad)).alias("share"),
    )


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``host`` and ``bound``, the lower bound of its good share, from rows of ``host`` and ``good``.

    ``good`` is a boolean, or null for pages without an outcome: their hosts get
    the bound that their domain, suffix or all pages suggest.
    ``suffixes`` are those of several parts, such as ``co.uk``.
    """
    domain, suffix = registered("host", suffixes)
    total = [F.sum("good").alias("good"), F.sum("bad").alias("bad")]
    hosts = (
        outcomes.groupBy("host")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .withColumn("domain", domain)
        .withColumn("suffix", suffix)
        .checkpoint()
    )
    every = hosts.agg(*total).first()
    share = ((every["good"] or 0) + 1) / ((every["good"] or 0) + (every["bad"] or 0) + 2)
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*total).withColumn("above", F.lit(share)), "above")
    domains = hosts.groupBy("domain", "suffix").agg(*total)
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("share").alias("above")), "suffix"), "above")
    posterior = _shrunk(hosts.join(domains.select("domain", F.col("share").alias("above")), "domain"), "above")
    pages = F.col("good") + F.col("bad")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (pages + 1))
    return posterior.select("host", F.greatest(F.lit(0.0), F.col("share") - 1.645 * deviation).alias("bound"))


def judge_urls(
    pages: DataFrame,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    good_col: str = "good",
    threshold: float = 0.5,
    suffixes: Sequence[str] = SUFFIXES,
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``bound`` and ``verdict``.

    ``good_col`` says whether a page turned out good, null if unknown. A null
    url, or one without ``://``, has an empty host and path and is judged as the
    host of that name. User names and ports stay in ``host`` but don't count for its record. Repeated rows stay repeated, an empty table gives no rows,
    and other columns are ignored.
    """
    parsed = pages.select(
        F.col(id_col), url_host(url_col).alias("host"), url_path(url_col).alias("path"),
        F.col(good_col).cast("boolean").alias("good"),
    )
    # Written out, so that the join can split the pages of a large host.
    known = host_reputation(parsed.select(without_port("host").alias("host"), "good"), suffixes).checkpoint().withColumnRenamed("host", "site")
    verdict = F.when(F.col("rule").isin(*allow), "allow") if allow else F.when(F.lit(False), "allow")
    verdict = verdict.when(F.col("rule").isNotNull(), "block").when(F.col("bound") >= threshold, "allow")
    return (
        parsed.drop("good").withColumn("site", without_port("host")).join(known, "site", "left")
        .withColumn("rule", fitting_rule([*allow, *block], "host", "path"))
        .select(id_col, "host", "path", "rule", verdict.otherwise("block").alias("verdict"), "bound")
    )
