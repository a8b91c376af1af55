"""Filtering urls by rules, and by the reputation of their host where no rule fits.

Pages with a known outcome vote for their host.  A host with few of them leans
on its registered domain, that on its suffix, and that on all pages: each level
gives the next a beta prior whose weight is estimated from how much the groups
of that level differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.sizes import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The levels from the widest to the narrowest.
LEVELS = ["suffix", "domain", "host"]
#: Bounds for a prior's weight, in pages.
#: Country suffixes such as co.uk, under which domains are registered like under com.
TWO_PART_SUFFIX = r"^(co|com|org|net|ac|gov|edu)\.[a-z]{2}$"
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1000.0


def url_parts(url: Column) -> dict[str, Column]:
    """``host`` and ``path``; both are empty where the url is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", i), F.lit(""))
    return {"host": F.translate(part(1), UPPER, LOWER), "path": part(2)}


def _levels() -> dict[str, Column]:
    """The suffix under which domains are registered, and the domain with one label more."""
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), n), F.least(F.size(labels), n)), ".")
    size = F.when(last(F.lit(2)).rlike(TWO_PART_SUFFIX), 2).otherwise(1)
    return {"suffix": last(size), "domain": last(size + 1)}


def content_outcomes(pages: DataFrame, least_words: int = 50) -> DataFrame:
    """``(page_id, good)``: 1 for pages with at least ``least_words`` words of text in their ``html``, outside menus, scripts and tags."""
    text = F.regexp_replace("html", r"(?is)<(script|style|nav|header|footer)\b.*?</\1>|<!--.*?-->|<[^>]*+>", " ")
    words = F.size(F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " "))
    return pages.select("page_id", (words >= least_words).cast("int").alias("good"))


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest key of ``rules`` (a host and the start of a path) that fits the columns ``host`` and ``path``."""
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))) & F.startswith(F.col("path"), F.lit(slash + path))
        rule = F.when(fits, F.lit(text)).otherwise(rule)
    return rule


def _prior_weight(groups: DataFrame) -> float:
    """The weight of a beta prior over groups with ``good`` of ``n`` pages around an expected share ``prior``, by moments."""
    share, mean = F.col("good") / F.col("n"), F.col("prior")
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (share - mean) ** 2).alias("spread"),
        F.sum(mean * (1 - mean)).alias("chance"),
        F.sum(F.col("n") * mean * (1 - mean)).alias("scale"),
    ).first()
    if not row.spread or not row.scale or row.scale <= row.chance:
        return MOST_WEIGHT
    between = (row.spread - row.chance) / (row.scale - row.chance)  # correlation of two pages of a group
    return min(max(1 / between - 1, LEAST_WEIGHT), MOST_WEIGHT) if between > 0 else MOST_WEIGHT


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(host, expected, deviation)``: the posterior share of good pages of each host in ``hosts``.

    ``outcomes`` has ``host`` and ``good`` (1 or 0) for each page with a known
    outcome; without any, each host is expected to be even.
    """
    known = outcomes.groupBy("host").agg(F.sum("good").alias("good"), F.count("good").alias("n"))
    known = hosts.select("host").distinct().join(known, "host", "left").fillna(0).withColumns(_levels()).checkpoint()
    row = known.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    rated = known.withColumns({"prior": F.lit((1 + (row.good or 0)) / (2 + (row.n or 0))), "weight": F.lit(2.0)})
    for level in LEVELS:
        groups = rated.groupBy(level).agg(F.sum("good").alias("good"), F.sum("n").alias("n"), F.first("prior").alias("prior"))
        weight = _prior_weight(groups)
        posterior = (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)
        groups = groups.select(level, posterior.alias("prior"), (F.col("n") + weight).alias("weight"))
        rated = rated.drop("prior", "weight").join(groups, level)
    share = F.col("prior")
    return rated.select("host", share.alias("expected"), F.sqrt(share * (1 - share) / (F.col("weight") + 1)).alias("deviation"))


def judge_urls(pages: DataFrame, rules: dict[str, str], outcomes: DataFrame | None = None, least_share: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """``page_id, host, path, rule, verdict, expected`` for every page.

    The longest fitting rule decides.  Other pages are judged by their host, from the
    known outcomes: those in ``outcomes``, ``(page_id, good)`` with good 1 or
    0, and by default the verdicts of the rules.  A host is blocked if
    even the upper bound of its share of good pages, ``deviations`` standard
    deviations above the expected one, lies under ``least_share``.
    """
    allowed = F.lit(None).cast("string")
    for text, verdict in rules.items():
        allowed = F.when(F.col("rule") == text, F.lit(verdict)).otherwise(allowed)
    parts = pages.select("page_id", *(c.alias(n) for n, c in url_parts(F.col("url")).items()))
    ruled = parts.withColumn("rule", fitting_rule(rules)).withColumn("ruled", allowed)
    if outcomes is None:
        known = ruled.where("rule is not null").select("host", (F.col("ruled") == "allow").cast("int").alias("good"))
    else:
        known = ruled.join(outcomes.select("page_id", "good"), "page_id").select("host", "good")
    # Sent to the pages where it fits, so that a host with very many of them is not gathered in one task.
    reputation = broadcast_if_small(host_reputation(known, ruled).checkpoint(), 40 + F.octet_length("host"))
    bound = F.col("expected") + deviations * F.col("deviation")
    return ruled.join(reputation, "host").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(bound < least_share, "block").otherwise("allow")).alias("verdict"), "expected"
    )
