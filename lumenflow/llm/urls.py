"""URL filtering by explicit rules and by the reputation of hosts.

Labelled pages tell how often a host's pages turned out bad. Hosts with few
labels borrow from their registered domain, domains from their suffix, and
suffixes from all pages: each level's share is the prior (a beta distribution)
of the level below, as strong as the groups of that level are alike. A host is
blocked if even a cautious bound of its share of bad pages is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenflow.session import cut_lineage

# Suffixes of two labels below which domains are registered, besides those of one label.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "net.au", "org.au", "org.uk")
LEVELS = ("suffix", "domain", "host")


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add `host` (A-Z lower-cased) and `path` of `url`; both are empty for a null url or one without `://`."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)\z", 1)
    lower = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def _registered(host: Column) -> dict[str, Column]:
    labels = F.split(host, r"\.")
    last = F.substring_index(host, ".", -2)
    long = last.isin(*LONG_SUFFIXES)
    domain = F.when(long & (F.size(labels) > 2), F.substring_index(host, ".", -3)).otherwise(last)
    return {"domain": domain, "suffix": F.when(long, last).otherwise(F.substring_index(host, ".", -1))}


def longest_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """Rule and verdict for `host` and `path`: of all rules that fit, the longest; null if none does.

    A rule like `example.net/en/` fits its host and all subdomains where the path starts with its path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def reputations(outcomes: DataFrame, *, z: float = 1.64) -> dict[str, DataFrame]:
    """For each level, from `suffix` to `host`, the estimated share of bad pages of its groups in `outcomes` (`host`, `bad` 0/1).

    Each table has the names down to its level, `n_labelled`, `share`, its
    lower `bound`, and `bound_below`: the lower bound for a host of the group
    that has no labels, which is the lower the more such hosts differ. Rows
    with a null host or outcome are ignored; without rows the tables are empty.
    """
    hosts = outcomes.dropna(subset=["host", "bad"]).groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    hosts = cut_lineage(hosts.withColumns(_registered(F.col("host"))))
    total = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = total[1] / total[0] if total[0] else 0.0
    levels, strengths, above = {}, {}, None
    for k, level in enumerate(LEVELS):
        names = LEVELS[: k + 1]
        groups = hosts.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        prior = groups.withColumn("prior", F.lit(overall)) if above is None else groups.join(above, list(LEVELS[:k]))
        strengths[level] = strength = _prior_strength(prior)
        a, b = F.col("bad") + F.col("prior") * strength, F.col("n") - F.col("bad") + (1 - F.col("prior")) * strength
        levels[level] = prior.withColumns({"share": a / (a + b), "variance": a * b / ((a + b) ** 2 * (a + b + 1))})
        above = levels[level].select(*names, F.col("share").alias("prior"))
    lower = lambda variance: F.greatest(F.col("share") - z * F.sqrt(variance), F.lit(0.0))
    for k, level in enumerate(LEVELS):
        below = F.col("variance")
        for deeper in LEVELS[k + 1 :]:
            # A group's own share spreads around the share of the group above it.
            below = below + (F.col("share") * (1 - F.col("share")) - below) / (strengths[deeper] + 1)
        levels[level] = levels[level].select(*LEVELS[: k + 1], F.col("n").alias("n_labelled"), "share", lower(F.col("variance")).alias("bound"), lower(below).alias("bound_below"))
    return levels


def blocked_hosts(hosts: DataFrame, outcomes: DataFrame, limit: float) -> DataFrame:
    """The `host`s whose bound exceeds `limit`; one without labels is judged by its domain, else by its suffix."""
    levels = reputations(outcomes)
    known = levels["host"].select("host", "bound")
    unknown = hosts.select("host").where(F.col("host") != "").distinct().join(known, "host", "left_anti").withColumns(_registered(F.col("host")))
    by_domain = levels["domain"].select("domain", F.col("bound_below").alias("_domain"))
    # One row for each public suffix that has labels.
    by_suffix = F.broadcast(levels["suffix"].select("suffix", F.col("bound_below").alias("_suffix")))
    borrowed = unknown.join(by_domain, "domain", "left").join(by_suffix, "suffix", "left").select("host", F.coalesce("_domain", "_suffix").alias("bound"))
    return known.unionByName(borrowed).where(F.col("bound") > limit).select("host")


def _prior_strength(groups: DataFrame) -> float:
    """How many labelled pages the prior is worth: few if groups differ more than chance explains (method of moments)."""
    p, n = F.col("prior"), F.col("n")
    sums = groups.agg(F.sum(n * (F.col("bad") / n - p) ** 2), F.sum(p * (1 - p)), F.sum(n * p * (1 - p)), F.sum(n)).first()
    between, chance, variance, rows = (float(x or 0) for x in sums)
    excess = max(between - chance, 0.0) / max(rows, 1.0)
    variance /= max(rows, 1.0)
    return min(max(variance / excess - 1, 1.0), 1000.0) if excess else 1000.0


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], *, limit: float = 0.25) -> DataFrame:
    """Judge every row's `url`: adds `host`, `path`, `rule` and `verdict` (`allow` or `block`).

    `outcomes` has a `page_id` and whether that page was `bad` (0/1). Explicit
    rules decide first; elsewhere a host is blocked if the lower bound of its
    share of bad pages exceeds `limit`. For a host without labels the bound
    comes from its registered domain, or from its suffix if the domain has
    none either. Hosts of unknown suffixes, null urls and urls without a host
    are allowed unless a rule fits. Repeated rows are each
    judged. Columns of `pages` with one of the added names are replaced.
    """
    pages = with_url_parts(pages.drop("host", "path", "rule", "verdict", "bound"))
    known = outcomes.dropna().groupBy("page_id").agg(F.max("bad").alias("bad"))
    labelled = pages.select("page_id", "host").where(F.col("host") != "").join(known, "page_id")
    blocked = blocked_hosts(pages, labelled, limit).withColumn("_by_host", F.lit("block"))
    rule, verdict = longest_rule(rules)
    judged = pages.join(blocked, "host", "left").withColumns({"rule": rule, "verdict": F.coalesce(verdict, F.col("_by_host"), F.lit("allow"))})
    return judged.drop("_by_host")
