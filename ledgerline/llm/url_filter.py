"""URL filtering by host rules and by an exact list of URLs behind a blocked Bloom filter.

The list is compared by canonical URL.  A Bloom filter of bounded size, made of blocks of 256 bits, goes to
every task; a URL touches one block only.  Pages that the filter clears are never shuffled.
The few possible hits are joined to the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.llm.bloom import MOST_FILTER_BYTES, build_filter, may_contain

class Rule(NamedTuple):
    """Allow or block a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking parameters and final slash."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: ~x.rlike(r"^($|utm_|gclid=|fbclid=)")))
    return F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = (), url: str = "url", listed_url: str = "url",
               most_filter_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` (allow or block) to every page.

    A rule decides where one fits; otherwise listed URLs are blocked.  URLs that are NULL or
    have no ``://`` have an empty host and path and are allowed; repeated pages are judged alike.
    ``rules`` is a short list; long lists belong in ``listed``.
    """
    if clash := {"host", "path", "rule", "listed", "verdict", "canonical"} & set(pages.columns):
        raise ValueError(f"rename these columns first: {sorted(clash)}")
    list_urls = listed.select(canonical(F.col(listed_url)).alias("canonical")).filter("canonical != ''").distinct()
    judged = (pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url)), "canonical": canonical(F.col(url))})
              .withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules) if rules else F.expr("cast(NULL AS struct<rule: string, verdict: string>)")))
    table = build_filter(list_urls.select(F.xxhash64("canonical").alias("hash")), most_filter_bytes)
    possible = judged.withColumn("_possible", may_contain(table, judged, F.xxhash64("canonical")))
    clear = possible.filter(~F.col("_possible")).withColumn("listed", F.lit(False))
    hits = (possible.filter("_possible").join(list_urls.withColumn("_found", F.lit(True)), "canonical", "left")
            .withColumn("listed", F.coalesce("_found", F.lit(False))).drop("_found"))
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("listed"), "block").otherwise("allow"))
    return (clear.unionByName(hits).withColumns({"rule": F.col("_rule.rule"), "verdict": verdict})
            .select(*pages.columns, "host", "path", "rule", "listed", "verdict"))
