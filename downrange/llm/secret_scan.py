"""Detect credentials in documents, using a trigram index to prefilter candidates per pattern.

All document processing is done with DataFrame expressions.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.llm.tables import finish_step, join_sparse, text_key, select_texts
from downrange.llm.trigram_index import (
    build_index,
    find_candidates,
    explode_candidates,
    build_trigram_query,
)


class SecretRule(NamedTuple):
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. The secret is the capture group ``group``, which
    must end where the match ends. Secrets shorter than ``min_length`` are dropped. The reported
    span covers the secret, or the whole match if ``spans_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials that can be identified by their published formats.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]+"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s:/@]++)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret, ignoring duplicate input rows. Different kinds may overlap.

    Rules with required trigrams run only on the candidates from ``index``, a stored result of
    ``build_index`` that is built on demand if omitted. The other rules scan every text.

    Null or empty texts have no secrets, and long texts are scanned in full. Rows with a null
    ``doc_id`` and extra columns are ignored.

    Returns:
        doc_id, kind, start, end (zero-based code point offsets, end exclusive), secret, and
        text_key, which identifies the source text when a ``doc_id`` has several.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give one or more rules, each of its own kind")
    texts = select_texts(docs)
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    scans = []
    if unindexed_filters := {
        rule: F.lit(True) for rule in rules if rule.kind not in queries
    }:
        scans.append(_matches(texts, unindexed_filters))
    if queries:
        postings = build_index(docs) if index is None else index
        candidates = finish_step(explode_candidates(find_candidates(postings, queries)))
        candidate_texts = join_sparse(texts, candidates)
        indexed_rules = [r for r in rules if r.kind in queries]
        indexed_filters = {
            rule: F.array_contains("queries", rule.kind) for rule in indexed_rules
        }
        scans.append(_matches(candidate_texts, indexed_filters))

    # A match's end offset is the running total of the match lengths and the gaps before them.
    match_window = Window.partitionBy("doc_id", "text_key", "kind").orderBy("number")
    matches = reduce(DataFrame.unionByName, scans).repartition("doc_id").distinct()
    with_offsets = matches.withColumn("end", F.sum("advance").over(match_window))
    start = (F.col("end") - F.col("width")).alias("start")
    secrets = with_offsets.filter(F.length("secret") >= F.col("min_length"))
    return secrets.select("doc_id", "kind", start, "end", "secret", "text_key")


def _matches(texts: DataFrame, rule_filters: dict[SecretRule, Column]) -> DataFrame:
    """Return one row per match, applying each rule only to the texts that pass its filter."""

    def apply_rule(rule: SecretRule) -> Column:
        pattern = F.lit(rule.pattern)
        result = F.struct(
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.min_length).alias("min_length"),
            F.lit(rule.spans_match).alias("spans_match"),
            F.transform(F.split("text", pattern), lambda gap: F.length(gap)).alias(
                "gaps"
            ),
            F.regexp_extract_all("text", pattern, 0).alias("matches"),
            F.regexp_extract_all("text", pattern, rule.group).alias("secrets"),
        )
        return F.when(rule_filters[rule] & F.col("text").rlike(rule.pattern), result)

    rule_results = F.inline(F.array_compact(F.array(*map(apply_rule, rule_filters))))
    scanned = texts.select("doc_id", text_key(), rule_results)
    match_index = F.col("number")
    match_length = F.length(F.col("matches")[match_index])
    return scanned.select(
        "*", F.posexplode("secrets").alias("number", "secret")
    ).select(
        "doc_id",
        "text_key",
        "kind",
        "min_length",
        "number",
        "secret",
        F.when(F.col("spans_match"), match_length)
        .otherwise(F.length("secret"))
        .alias("width"),
        (F.col("gaps")[match_index] + match_length).alias("advance"),
    )
