"""Tests for secret scanning against a plain regex reference. All credentials here are fake."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import queries, secrets
from shelfline.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    extract_trigram_query,
    trigrams_in,
)
from tests.llm.support import (
    assert_no_python_or_cross_join,
    documents,
    edge_case_rows,
    get_physical_plan,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

TEXTS = [
    '😀é Password": "hunter2hunter2" and API_KEY=abcdefgh apikey = short',
    "token=secret: abcdefghij",
    f'token = "{"a1" * 20}" AKIA{"B" * 12} AKIA{"B" * 11} {"f" * 31} {"0" * 32}',
    f"toKen=abcdefghij ghp_{'x' * 36} xoxb-1234567890 sk_live_{'y' * 16} AIza{'z' * 35}",
    "-----BEGIN RSA PRIVATE KEY-----\nhttps://user:madeup@example.org eyJmadeup00.eyJmadeup00.madeup00",
    f"{'ab' * 16} " * 5_000,
]


def reference_find_secrets(text, rules=secrets.RULES):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def as_tuples(result_df):
    return [(doc_id, tuple(map(tuple, spans))) for doc_id, spans in result_df.collect()]


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(subquery, text) for subquery in query.parts
    )


def test_spans_match_full_regex_scan(spark):
    rows = [
        *enumerate(TEXTS),
        *edge_case_rows(),
        (None, TEXTS[0]),
        (0, TEXTS[0]),
        (0, TEXTS[2]),
    ]
    result_df = secrets.scan(documents(spark, rows))
    assert (
        reference_find_secrets(TEXTS[0]) == (("assign", 3, 29), ("assign", 35, 51))
        and reference_find_secrets(TEXTS[1]) == ()
    )
    assert {kind for text in TEXTS for kind, _, _ in reference_find_secrets(text)} == {
        rule.kind for rule in secrets.RULES
    }
    assert_same_rows(
        as_tuples(result_df),
        [(doc_id, reference_find_secrets(text)) for doc_id, text in rows],
    )
    assert_no_python_or_cross_join(result_df)


def test_empty_table_has_no_findings(spark):
    assert secrets.scan(documents(spark, []), secrets.BASE_RULES).collect() == []


def test_stored_index_limits_scan_to_candidate_documents(spark, tmp_path):
    docs_df = documents(spark, enumerate(["Pin-1234", "pin", "pin-x", "in- pin"]))
    rules = [secrets.Rule("pin", r"Pin-\d+")]
    secrets.build_index(docs_df).orderBy("trigram").write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert "In(trigram" in get_physical_plan(secrets.candidates(index_df, rules))
    assert_same_rows(
        secrets.candidates(index_df, rules).select("doc.doc_id"), [(0,), (2,), (3,)]
    )
    assert_same_rows(
        as_tuples(secrets.scan(docs_df, rules, index_df)),
        [(0, (("pin", 0, 8),)), (1, ()), (2, ()), (3, ())],
    )


def test_only_rules_without_required_trigrams_need_a_full_scan():
    assert [
        rule.kind
        for rule in secrets.RULES
        if extract_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert trigrams_in(extract_trigram_query("AKIA[A-Z0-9]+")) == {"aki", "kia"}
    assert trigrams_in(extract_trigram_query("ab[cd]e?")) == {"abc", "abd"}
    assert {
        extract_trigram_query(pattern)
        for pattern in ("abc|d", "(abc)*", r"\p{L}abc", "[a[b]]cde")
    } == {MATCH_ALL}


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "ab", "abc", "[ab]", "[^a]", "[a-c]", ".", r"\b", "é"]),
    lambda inner: st.one_of(
        st.tuples(inner, inner).map("".join),
        st.tuples(inner, inner).map(lambda pair: f"({pair[0]}|{pair[1]})"),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}"])).map(
            lambda p: f"(?:{p[0]}){p[1]}"
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    PATTERNS,
    st.lists(
        st.lists(st.sampled_from(["a", "B", "ab", "abc", "é", " "]), max_size=8).map(
            "".join
        )
    ),
)
def test_trigram_query_never_excludes_a_match(pattern, texts):
    query = extract_trigram_query(pattern)
    assert all(holds(query, text) for text in texts if re.search(pattern, text))


def test_query_counts_and_hashes_base_rule_spans(spark, sample_dir):
    def build_expected_row(doc):
        base_spans = reference_find_secrets(doc["text"], secrets.BASE_RULES)
        format_spans = lambda spans: ",".join("%s:%d:%d" % s for s in spans)
        counts = [
            sum(kind == rule.kind for kind, _, _ in base_spans)
            for rule in secrets.BASE_RULES
        ]
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        return (
            doc["doc_id"],
            *counts,
            digest,
            format_spans(reference_find_secrets(doc["text"])),
        )

    assert_same_rows(
        queries.secret_findings(spark, sample_dir),
        map(build_expected_row, read_rows(sample_dir, "documents")),
    )
