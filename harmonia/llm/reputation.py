"""URL filtering by rules and by the reputation of hosts.

Rules decide about the urls that they fit.  For the others the host counts: of
its pages that rules judge, the share that they block is shrunk towards that of
its registered domain, the domain's towards that of its suffix, and the suffix's
towards that of all judged pages, each by a beta prior whose strength is estimated
from how much the groups differ.  A host is blocked when the share is above the limit even at the lower
bound of its posterior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.llm.storage import settled

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rules as (verdict, host and path); a rule holds for the host and all below it.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Labels below which sites are registered, as ``co`` in ``co.uk``: with the last label they make up a suffix.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org", "uk")
_SUFFIX = rf"((?:{'|'.join(SHARED_LABELS)})\.)?[^.]*$"
#: A host is blocked when its share of bad pages exceeds LIMIT by this many standard deviations.
BOUND = 1.64
LIMIT = 0.5
#: The least and the most pages that a prior is worth; with fewer, a page or two would decide about a host.
STRENGTH = (10.0, 1000.0)
#: Bad pages and pages assumed before any is judged.
ASSUMED = (1, 10)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, below = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(groups: DataFrame, rate: float) -> float:
    """How many pages a prior is worth: high where the groups' shares hardly differ."""
    spread = F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - rate, 2)) / F.sum("n")
    between = groups.filter("n > 0").agg(spread.alias("v")).first()["v"] or 0.0
    return min(max(rate * (1 - rate) / max(between, 1e-9) - 1, STRENGTH[0]), STRENGTH[1])


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host, n, bad, rate, lowest`` from ``outcomes`` with a ``host`` and a boolean ``is_bad`` for each page.

    Pages whose ``is_bad`` is null don't count; a host with no others has the
    rate of its domain.  ``rate`` is the posterior mean of a host's share of bad pages and ``lowest``
    its lower bound.  Pages are counted before anything is shuffled, so a host
    with many pages is no heavier than another.
    """
    hosts = settled(
        outcomes.groupBy("host").agg(F.count("is_bad").alias("n"), F.count_if("is_bad").alias("bad"))
        .withColumn("domain", F.regexp_extract("host", rf"(?<![^.])([^.]*\.)?{_SUFFIX}", 0))
        .withColumn("suffix", F.regexp_extract("host", rf"(?<![^.]){_SUFFIX}", 0))
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    rate = ((total["bad"] or 0) + ASSUMED[0]) / ((total["n"] or 0) + ASSUMED[1])
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    def shrunk(prior: str | float, strength: float) -> Column:
        return (F.col("bad") + strength * (F.col(prior) if isinstance(prior, str) else F.lit(prior))) / (F.col("n") + strength)

    by_suffix = suffixes.select("suffix", shrunk(rate, _strength(suffixes, rate)).alias("suffix_rate"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", shrunk("suffix_rate", _strength(domains, rate)).alias("domain_rate"))
    strength = _strength(hosts, rate)
    mean = F.col("rate")
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))
    return (
        hosts.join(by_domain, "domain")
        .select("host", "n", "bad", shrunk("domain_rate", strength).alias("rate"))
        .withColumn("lowest", F.greatest(mean - BOUND * deviation, F.lit(0.0)))
    )


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, reputation`` added.

    Only pages that a rule judges count for their host.  The verdict is the
    fitting rule's, else that of the host's reputation.  A null url, or one
    without ``://``, has an empty host, which has a reputation like any other.
    Columns named like a result are replaced.
    """
    own = pages.drop("host", "path", "rule", "verdict", "reputation")
    read = own.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = read.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(judged.select("host", (F.col("fit.verdict") == "block").alias("is_bad"))).select("host", F.col("rate").alias("reputation"), "lowest")
    by_host = F.when(F.col("lowest") > LIMIT, "block").otherwise("allow")
    return judged.join(known, "host", "left").select(
        *own.columns, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), by_host).alias("verdict"), "reputation",
    )
