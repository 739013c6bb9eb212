"""URL filtering by host and path rules, and by logistic regression where no rule fits."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcube.llm.samples import sample_per_class


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, and the paths that start with path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
#: The model is fitted to at most so many labelled urls of each verdict.
SAMPLE_URLS = 2_000
#: Character n-grams are hashed to so many weights.
WEIGHTS, SIZES = 1_024, (3, 4)
STEPS, RATE = 100, 0.3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path behind it; both are empty for a null url and one without ://."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_column(host: Column, path: Column, rules: tuple[Rule, ...], value) -> Column:
    """value(rule) of the longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def features(host: Column, path: Column) -> Column:
    """Hashed character n-grams of host and path, which don't share their n-grams."""

    def grams(part: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(part) - (n - 1))
        return F.transform(starts, lambda i: F.pmod(F.hash(F.substring(part, i, F.lit(n))), F.lit(WEIGHTS)))

    parts = F.concat(F.lit("^^"), host, F.lit("$$")), F.concat(F.lit("//"), path, F.lit("??"))
    return F.concat(*(grams(part, n) for part in parts for n in SIZES))


def probability(grams: Column, weights: list[float]) -> Column:
    """The chance of a block: the logistic function of the scaled sum of its weights; the last weight is the intercept."""
    table = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(grams, F.lit(0.0), lambda sum_, i: sum_ + F.get(table, i))
    return 1 / (1 + F.exp(-(total / F.sqrt(F.size(grams)) + weights[-1])))


def fit_weights(labelled: DataFrame) -> list[float]:
    """Weights of a logistic regression on a small table with columns host, path and verdict.

    Collects the n-grams of the table, which must be bounded. Both verdicts
    count alike. With a verdict missing all weights are 0.
    """
    rows = labelled.select("host", "path", features(F.col("host"), F.col("path")).alias("grams"), "verdict").collect()
    rows.sort(key=lambda r: (r["host"], r["path"]))
    blocked = np.array([r["verdict"] == "block" for r in rows])
    weights, past = np.zeros(WEIGHTS + 1), np.full(WEIGHTS + 1, 1e-6)
    if blocked.all() or not blocked.any():
        return weights.tolist()
    sizes = np.array([len(r["grams"]) for r in rows])
    grams, owner = np.concatenate([r["grams"] for r in rows]), np.repeat(np.arange(len(rows)), sizes)
    share = np.where(blocked, 0.5 / blocked.sum(), 0.5 / (~blocked).sum())
    for _ in range(STEPS):
        logits = np.bincount(owner, weights[grams]) / np.sqrt(sizes) + weights[-1]
        pull = (0.5 + 0.5 * np.tanh(0.5 * logits) - blocked) * share
        slope = np.bincount(grams, (pull / np.sqrt(sizes))[owner], WEIGHTS + 1)
        slope[-1] = pull.sum()
        past += slope**2
        weights -= RATE * slope / np.sqrt(past)
    return weights.tolist()


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every url.

    The longest rule that fits decides. Other urls are blocked if a logistic
    regression on hashed character n-grams of host and path says so with more
    than even chances. It learns from labelled (columns url and verdict), or,
    without that, from the urls that rules decide; either way from a bounded sample.

    Returns one row for each row of pages: page_id, host, path, rule (such as
    net/, else null), verdict (allow or block) and score (the model's chance of a
    block). A null url and one without :// have an empty host and path and are
    judged like others. If no url is labelled allow, or none block, the model
    allows everything. Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    host, path = F.col("host"), F.col("path")
    by_rule = rule_column(host, path, rules, lambda r: r.verdict)
    if labelled is None:
        known = urls.select("host", "path", by_rule.alias("verdict"))
    else:
        known = labelled.select(*(c.alias(n) for c, n in zip(host_and_path(F.col("url")), ("host", "path"), strict=True)), "verdict")
    known = known.where(F.col("verdict").isin("allow", "block")).distinct().withColumn("place", F.concat("host", "path"))
    weights = fit_weights(sample_per_class(known, "verdict", SAMPLE_URLS, "place"))
    judged = urls.select(
        "page_id", "host", "path", features(host, path).alias("grams"), by_rule.alias("by_rule"),
        rule_column(host, path, rules, lambda r: r.host + r.path).alias("rule"),
    )
    return judged.withColumn("score", probability(F.col("grams"), weights)).select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", F.when(F.col("score") > 0.5, "block").otherwise("allow")).alias("verdict"), "score"
    )
