"""Allow or block URLs: by rules where one fits, else by boosted trees.

The trees see only how a URL is written: lengths, depth, digits, entropy,
parameters, and how often labelled URLs with the same suffix were blocked.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.boosted_trees import fit_boosted_trees, sample_rows

SUFFIXES = 5_000


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, written as host and path, that fits a URL; null if none does.

    A rule fits its host and all its subdomains where the path starts with the rule's.
    """
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, start = rule.partition("/")
        fits = ((host == own) | F.endswith(host, F.lit(f".{own}"))) & F.startswith(path, F.lit(slash + start))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def url_suffixes(url: str) -> tuple[str, str]:
    """The last label and the last two labels of a URL's host."""
    host = re.split(r"[/?#]", url.partition("://")[2], maxsplit=1)[0].lower().split(".")
    return host[-1], ".".join(host[-2:])


def url_features(url: str, blocked: Mapping[str, float], usual: float) -> list[float]:
    """Lexical features of one URL."""
    place, _, query = url.partition("?")
    host, _, path = place.partition("://")[2].partition("/")
    n = max(1, len(url))
    counts = Counter(url)
    return [
        float(len(url)), float(len(host)), float(len(path)), float(host.count(".")),
        float(len([p for p in path.split("/") if p])), sum(c.isdigit() for c in url) / n,
        -sum(c / n * math.log2(c / n) for c in counts.values()), float(len([p for p in query.split("&") if p])),
        float(host.count("-")), *[blocked.get(s, usual) for s in url_suffixes(url)],
    ]


def fit_url_filter(labelled: DataFrame, max_rows: int = 50_000) -> Callable[[DataFrame], DataFrame]:
    """Learn from ``url`` and ``label`` (1: blocked); returns a function that adds ``score`` to rows with a ``url``.

    At most ``max_rows`` distinct labelled URLs are used.  A null URL is scored as an empty one.
    """
    train = sample_rows(labelled.where("label is not null and url is not null").groupBy("url").agg(
        F.max("label").alias("label")), "url", max_rows).cache()
    seen: dict[str, list[int]] = {}
    total = [1, 2]
    for r in train.toLocalIterator():
        for counts in (total, *(seen.setdefault(s, [0, 0]) for s in url_suffixes(r["url"]))):
            counts[0] += int(r["label"])
            counts[1] += 1
    usual = total[0] / total[1]
    common = sorted(seen, key=lambda s: (-seen[s][1], s))[:SUFFIXES]
    # Rare suffixes tell little, so their share is drawn to the usual one.
    blocked = {s: (seen[s][0] + 5 * usual) / (seen[s][1] + 5) for s in common}

    def add_features(df: DataFrame) -> DataFrame:
        schema = df.select("*", F.array(F.lit(0.0)).alias("features")).schema
        at = df.columns.index("url")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = [url_features(u.as_py() or "", blocked, usual) for u in batch.column(at)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(features, pa.list_(pa.float64()))], schema.names)

        return df.mapInArrow(run, schema)

    score = fit_boosted_trees(add_features(train))
    train.unpersist()
    return lambda df: score(add_features(df))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], threshold: float = 0.5) -> DataFrame:
    """Verdict on every page's ``url``: that of the longest fitting rule, else of the trees.

    ``rules`` maps hosts and paths (``example.com/en/``) to ``allow`` or
    ``block``.  The trees learn which URLs the rules block among all URLs, so they
    block what is written like URLs that mostly are blocked, and two blocked paths
    don't condemn the rest of their host or suffix.  Returns
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (null where a rule
    decides).  A URL without ``://`` has no host and path and is judged by the trees.
    Without pages the result is empty.
    """
    split = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    blocks = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    score = fit_url_filter(ruled.select("url", F.coalesce(blocks, F.lit(False)).cast("int").alias("label")))
    judged = score(ruled)
    blocked = F.when(F.col("rule").isNotNull(), blocks).otherwise(F.col("score") >= threshold)
    return judged.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"),
                         F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
