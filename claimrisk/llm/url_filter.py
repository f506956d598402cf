"""Allow or block URLs by host and path rules, without joining the pages to the rules.

A URL can only match rules that consist of a suffix of its host and a prefix of its path. Three Bloom filter cascades
determine exactly which of those candidates are rules, as part of the page scan:

1. The first identifies the rule hosts among the host suffixes of all pages. Most URLs need only this check.
2. The second identifies the rules among the path prefixes of all pages under a rule host.
3. The third identifies the blocking rules among all rules.

Candidates are thus derived from the URL itself, regardless of the number or shape of the rules.
All logic uses built-in Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.bloom_cascade import BloomCascade
from claimrisk.runtime.scratch import TemporaryTables, materialize
from claimrisk.runtime.sessions import run_concurrently

ALLOW, BLOCK = "allow", "block"
RULES_PER_CASCADE = 2_000_000
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``, replacing any columns with those names.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows it
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``(host, path, verdict)``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule wins, with ties going to the longer host and then to ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default_verdict``. A null rule path is treated as empty, and rules without a
    host or verdict are ignored. A verdict other than ``allow`` or ``block`` raises ``ValueError``.

    All rows and their other columns are preserved, including duplicates and very long URLs, and empty input yields an
    empty result. The URLs are scanned three times, so pass a materialized table.

    Cascades are shipped to every task, so each is limited to about ``rules_per_cascade`` rules, at a few bytes per
    rule. Larger rule sets are hash-partitioned and applied one partition at a time.
    """
    valid_rules = rules.where("host != '' AND verdict IS NOT NULL")
    key = _rule_key(
        _lowercase_host(F.col("host")),
        F.coalesce(F.col("path").cast("string"), F.lit("")),
    )
    rules = valid_rules.select(key.alias("key"), "verdict")
    rule_count, invalid_verdict = rules.selectExpr(
        "count(*)", f"max(nullif(nullif(verdict, '{ALLOW}'), '{BLOCK}'))"
    ).first()
    if invalid_verdict is not None:
        raise ValueError(
            f"a rule's verdict must be {ALLOW} or {BLOCK}, not {invalid_verdict!r}"
        )

    url = F.coalesce(pages["url"].cast("string"), F.lit(""))
    classified = pages.drop(*_OUTPUT_COLUMNS).select(
        F.struct("*").alias("page"),
        _lowercase_host(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        F.lit(None).alias("best"),
    )
    num_partitions = max(1, math.ceil(rule_count / rules_per_cascade))

    def apply_rule_partition(df: DataFrame, partition: int) -> DataFrame:
        cascades = RuleCascades.build(
            rules.where(f"pmod(xxhash64(key), {num_partitions}) = {partition}"), df
        )
        return df.withColumn("best", F.greatest("best", cascades.best_rule))

    classified = apply_rule_partition(classified, 0)
    if num_partitions > 1:
        with TemporaryTables(pages.sparkSession) as tables:
            classified = tables.store(classified)
            for partition in range(1, num_partitions - 1):
                classified = tables.replace(
                    classified, apply_rule_partition(classified, partition)
                )
            classified = materialize(
                apply_rule_partition(classified, num_partitions - 1)
            )
    verdict = F.coalesce("best.verdict", F.lit(default_verdict))
    return classified.select(
        "page.*", "host", "path", "best.rule", verdict.alias("verdict")
    )


@dataclass(frozen=True)
class RuleCascades:
    """Rule-matching expressions over ``host`` and ``path``, valid only for the pages the cascades were built from."""

    candidates: Column
    best_rule: Column

    @classmethod
    def build(cls, rules: DataFrame, pages: DataFrame) -> RuleCascades:
        """Build cascades for ``(key, verdict)`` rules keyed by ``(host, path)``. The caller must limit the rule count."""
        stats = rules.agg(
            F.count("*"),
            F.max(F.size(F.split("key.host", r"\."))),
            F.max(F.length("key.path")),
        )
        (rule_count, max_labels, max_path_len), page_count = run_concurrently(
            pages.sparkSession, stats.fillna(0).first, pages.count
        )

        def build_cascade(
            keys: Column, keys_per_page: int, rule_col: str
        ) -> BloomCascade:
            universe = pages.select(F.explode(keys).alias("key"))
            return BloomCascade.build(
                rules.select(F.col(rule_col).alias("key")),
                universe,
                page_count * keys_per_page,
            )

        def build_candidates_and_matches() -> tuple[Column, Column]:
            suffixes = _host_suffixes(max_labels)
            candidates = _path_prefix_keys(
                F.filter(
                    suffixes, build_cascade(suffixes, max_labels, "key.host").contains
                ),
                max_path_len,
            )
            return candidates, F.filter(
                candidates, build_cascade(candidates, max_path_len + 1, "key").contains
            )

        (candidates, matches), block_cascade = run_concurrently(
            pages.sparkSession,
            build_candidates_and_matches,
            lambda: BloomCascade.build(
                rules.where(rules["verdict"] == BLOCK).select("key"),
                rules.select("key"),
                rule_count,
            ),
        )

        def to_precedence_key(key: Column) -> Column:
            rule = F.concat(key["host"], key["path"])
            verdict = F.when(block_cascade.contains(key), BLOCK).otherwise(ALLOW)
            return F.struct(
                F.length(rule),
                F.length(key["host"]),
                verdict.alias("verdict"),
                rule.alias("rule"),
            )

        return cls(candidates, F.array_max(F.transform(matches, to_precedence_key)))


def _host_suffixes(max_labels: int) -> Column:
    """Return the domain suffixes of ``host``: its last label, its last two labels and so on, up to ``max_labels``."""
    num_labels = F.least(
        F.regexp_count("host", F.lit(r"\.")) + 1, F.lit(max(max_labels, 1))
    )
    return F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )


def _path_prefix_keys(hosts: Column, max_path_len: int) -> Column:
    """Return a rule key for each combination of a host in ``hosts`` and a prefix of ``path``."""
    lengths = F.sequence(F.lit(0), F.least(F.length("path"), F.lit(max_path_len)))
    return F.flatten(
        F.transform(
            hosts,
            lambda host: F.transform(
                lengths, lambda n: _rule_key(host, F.left("path", n))
            ),
        )
    )


def _rule_key(host: Column, path: Column) -> Column:
    return F.struct(host.alias("host"), path.alias("path"))


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
