"""URL filter: host reputation by empirical Bayes, below a list of explicit rules.

Few pages of a host are labelled, so a host's own share of bad pages is
unreliable. It is shrunk towards the share of its registered domain, that one
towards its suffix, and that one towards the whole. How strongly each level
shrinks is itself estimated from the labelled pages (beta-binomial moments).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment; '' without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; '' without a host."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(length, rule, verdict) of the longest rule that fits, or null."""
    fits = []
    for rule, verdict in rules:
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        fits.append(F.when(on_host & path.startswith(slash + rule_path),
                           F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                    F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array_compact(F.array(*fits)))


def _shrink(groups: DataFrame, key: str, prior: Column) -> tuple[DataFrame, float]:
    """Posterior mean ``<key>_mean`` per group and the strength of the prior.

    The spread of the groups' bad counts beyond binomial noise gives the
    correlation within a group, and 1/correlation - 1 the prior's weight in pages.
    """
    var = F.col("mu") * (1 - F.col("mu"))
    known = groups.withColumn("mu", prior)
    extra, pairs = known.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mu"), 2) - F.col("n") * var),
        F.sum(F.col("n") * (F.col("n") - 1) * var)).first()
    rho = min(max((extra or 0.0) / pairs if pairs else 0.0, 1e-3), 0.999)
    strength = 1 / rho - 1
    mean = (F.col("bad") + strength * F.col("mu")) / (F.col("n") + strength)
    return known.withColumn(f"{key}_mean", mean).drop("mu"), strength


def host_reputation(hosts: DataFrame, outcomes: DataFrame, shared_suffixes: Sequence[str] = (),
                    z: float = 1.64) -> DataFrame:
    """Posterior share of bad pages per host.

    ``hosts`` has a column ``host``; ``outcomes`` has ``host`` and a boolean
    ``bad`` for each labelled page. ``shared_suffixes`` are suffixes of several
    labels under which separate owners register names. Returns host, domain,
    suffix, n (labelled pages), bad, host_mean, and bad_low and bad_high, the
    ends of a credible interval of ``z`` standard deviations. Hosts without
    labelled pages take their domain's share. Null outcomes are ignored.
    """
    known = "".join(re.escape(s) + "|" for s in shared_suffixes)
    name = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":\d*$", "")
    domain = F.regexp_extract(name, rf"(?:^|\.)([^.]+\.(?:{known}[^.]+))$", 1)
    counts = (outcomes.where(F.col("bad").isNotNull()).groupBy("host")
              .agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("int")).alias("bad")))
    table = stored(
        hosts.select("host").distinct().join(counts, "host", "left").na.fill(0, ["n", "bad"])
        .withColumn("domain", F.when(domain == "", name).otherwise(domain))
        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.", "")), "hosts")
    total = table.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((total[1] or 0) + 1) / ((total[0] or 0) + 2)
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    suffixes, _ = _shrink(table.groupBy("suffix").agg(*sums), "suffix", F.lit(overall))
    domains, _ = _shrink(table.groupBy("domain", "suffix").agg(*sums)
                         .join(suffixes.select("suffix", "suffix_mean"), "suffix"),
                         "domain", F.col("suffix_mean"))
    scored, strength = _shrink(table.join(domains.select("domain", "domain_mean"), "domain"),
                               "host", F.col("domain_mean"))
    mean, weight = F.col("host_mean"), F.col("n") + strength + 1
    reach = z * F.sqrt(mean * (1 - mean) / weight)
    return scored.select("host", "domain", "suffix", "n", "bad", "host_mean",
                         (mean - reach).alias("bad_low"), (mean + reach).alias("bad_high"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]],
               shared_suffixes: Sequence[str] = (), max_bad: float = 0.5) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` has page_id and url, ``outcomes`` url and ``bad``. The longest
    rule ``host/path-prefix`` that fits a url decides; it also holds for
    subdomains. Without one, a page is blocked when even the lower credible
    bound of its host's bad share exceeds ``max_bad``. Null urls and urls
    without ``://`` have an empty host and path and are judged as one host.
    Repeated rows stay repeated; an empty table gives an empty result.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = outcomes.select(url_host(F.col("url")).alias("host"), "bad")
    reputation = host_reputation(parts, labelled, shared_suffixes)
    judged = parts.join(reputation.select("host", "bad_low", "bad_high"), "host")
    hit = _matching_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None)
    by_host = F.when(F.col("bad_low") > max_bad, "block").otherwise("allow")
    if not rules:
        return judged.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                             by_host.alias("verdict"), "bad_low", "bad_high")
    return (judged.withColumn("hit", hit)
            .select("page_id", "host", "path", F.col("hit.rule").alias("rule"),
                    F.coalesce("hit.verdict", by_host).alias("verdict"), "bad_low", "bad_high"))
