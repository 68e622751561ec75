"""Detect credentials in text with a trigram inverted index, using only built-in Spark functions.

Each rule's pattern yields a Boolean query over trigrams. The postings of those trigrams are intersected by document,
and the pattern runs only on documents that satisfy its query. Rules without required trigrams use a full scan.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.documents import document_key, text_or_empty, join_findings
from shelfline.llm.expressions import let, prefix_sums
from shelfline.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    extract_trigram_query,
    trigrams_in,
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret, reporting the leftmost non-overlapping matches of a Java regex.

    The pattern must not produce empty matches. Matches whose `group` has fewer than `min_chars` characters still
    consume input, but are not reported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


# Credential assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules, plus other tokens and keys with published formats.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)


def build_index(docs: DataFrame) -> DataFrame:
    """Build the inverted index, with one (`trigram`, `doc`) posting per distinct byte trigram of each lowercased text.

    If persisted sorted by `trigram`, it can be reused with any rules, and scans read only the postings they need.
    If used directly, Spark pushes the trigram filter below the shuffle, so other postings are never materialised.
    """
    lowercased = docs.select(
        document_key(), F.lower(text_or_empty()).cast("binary").alias("bytes")
    )
    starts = F.when(F.length("bytes") >= 3, F.sequence(F.lit(1), F.length("bytes") - 2))
    offsets = lowercased.select("doc", "bytes", F.explode(starts).alias("start"))
    return offsets.select(
        F.substring("bytes", F.col("start"), 3).cast("string").alias("trigram"), "doc"
    ).distinct()


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each `doc` that satisfies an indexed rule's trigram query, with the positions of those `rules`."""
    queries = _queries(rules)
    postings = index.filter(
        F.col("trigram").isin(sorted(set().union(*map(trigrams_in, queries.values()))))
    )
    rule_ids = F.array(
        *[F.when(_is_satisfied(query), rule_id) for rule_id, query in queries.items()]
    ).cast("array<int>")
    return (
        postings.groupBy("doc")
        .agg(F.array_compact(rule_ids).alias("rules"))
        .filter(F.size("rules") > 0)
    )


def _queries(rules: Sequence[Rule]) -> dict[int, Query]:
    queries = {
        rule_id: extract_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    return {rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL}


def _is_satisfied(query: Query) -> Column:
    """Build an aggregate expression that checks whether a document's postings satisfy `query`."""
    if isinstance(query, str):
        return F.bool_or(F.col("trigram") == query)
    return reduce(
        operator.and_ if isinstance(query, AllOf) else operator.or_,
        map(_is_satisfied, query.parts),
    )


def scan(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return every row's `doc_id` and matched `spans` (`kind`, `start`, `end`), sorted by start and then rule order.

    Offsets are zero-based, in code points, and end-exclusive. Spans of different kinds may overlap. Null and empty
    texts have no spans; duplicate rows and null ids are scanned like any other row. If given, `index` must cover `docs`.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = _queries(rules)
    texts = docs.select(document_key(), text_or_empty())
    if queries:
        texts = join_findings(
            texts, candidates(build_index(docs) if index is None else index, rules)
        )

    def apply_rule(rule_id: int, rule: Rule) -> Column:
        is_candidate = (
            F.array_contains("rules", rule_id) if rule_id in queries else F.lit(True)
        )
        matches = F.when(
            is_candidate,
            F.when(
                F.col("text").rlike(rule.pattern),
                _match_spans(F.col("text"), rule_id, rule),
            ),
        )
        return F.coalesce(matches, F.array())

    sorted_spans = F.sort_array(
        F.concat(*[apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules)])
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return texts.select("doc.doc_id", spans.alias("spans"))


def _match_spans(text: Column, rule_id: int, rule: Rule) -> Column:
    """Compute spans from prefix sums of gap and match lengths, as Spark has no built-in for all match offsets."""

    def get_match_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), group),
            lambda match: F.length(match),
        )

    def build_span(end: Column, length: Column) -> Column:
        start = (end - length).alias("start")
        return F.struct(
            start,
            F.lit(rule_id).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            end.alias("end"),
        )

    def locate_matches(match_lengths: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(match_lengths))
        ends = prefix_sums(
            F.zip_with(gaps, match_lengths, lambda gap, length: F.length(gap) + length)
        )
        return F.zip_with(ends, match_lengths, build_span)

    spans = let(get_match_lengths(0), locate_matches)
    if not rule.min_chars:
        return spans
    valid_spans = F.zip_with(
        spans,
        get_match_lengths(rule.group),
        lambda span, length: F.when(length >= rule.min_chars, span),
    )
    return F.array_compact(valid_spans)
