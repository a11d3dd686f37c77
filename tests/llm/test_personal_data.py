"""All addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from tallylake.llm import queries
from tallylake.llm.personal_data import BootstrapConfig
from tests.llm.corpus import read_supplied_rows, texts, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, bag, create_df, settings, supplied

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *".@+- ()_\n😀é",
    "a",
    "b.c",
    "x@y.z",
    "1",
    "0255",
    "256",
    "1.2",
    "10.0.0.1",
    "+1 555",
]
FRAGMENTS += ["4111 1111-1111 1111", "0100", "99999999999"]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def find_non_rule_matches(
    spark, cases: list[str], detector=BootstrapConfig(), seeds=None
) -> set[tuple[str, str]]:
    results = detector.find(texts(spark, list(enumerate(cases))), seeds).collect()
    return {
        (span.kind, cases[row.doc_id][span.start : span.end])
        for row in results
        for span in row.spans
        if not span.by_rule
    }


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(10)
    cases = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(3_000)
    ]
    results = (
        BootstrapConfig(generations=0)
        .find(texts(spark, list(enumerate(cases))))
        .collect()
    )
    assert {span.kind for row in results for span in row.spans} == set(
        REFERENCE_PATTERNS
    )
    for row in results:
        rule_spans = sorted(
            (span.kind, span.start, span.end) for span in row.spans if span.by_rule
        )
        assert rule_spans == sorted(reference_spans(cases[row.doc_id])), cases[
            row.doc_id
        ]


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    local_numbers = [f"(030) 555-01{n:02}" for n in range(20)]
    cases = [f"Ring me at +49 30 555 0{n:03} today." for n in range(150)]
    cases += [f"ring ME AT {number}" for number in local_numbers]
    cases += [f"Fax: {number}" for number in [*local_numbers, "0800/12345"]]
    cases += [
        "Nobody answers 0800/12345.",
        "Made at 2024-01-01.",
        "Order no. AB-123456",
    ]
    cases += [f"See you at 19{n:02}-01-01" for n in range(99)]
    first_generation = {("phone", number) for number in local_numbers}
    assert (
        find_non_rule_matches(spark, cases, BootstrapConfig(generations=1))
        == first_generation
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert find_non_rule_matches(spark, cases) == first_generation | {
            ("phone", "0800/12345")
        }


def test_bootstrapping_ignores_duplicates_and_uses_seed_values_and_patterns(spark):
    cases = ["host 10.0.0.1"] * 200 + ["host build-77", 'Password = "made-up-1"']
    cases += [f"Badge EMP-{n:04}" for n in range(11)]
    seeds = create_df(
        spark,
        "value string, kind string",
        [(f"EMP-{n:04}", "staff") for n in range(10)],
    )
    staff_matches = {("staff", f"EMP-{n:04}") for n in range(11)}
    assert find_non_rule_matches(spark, cases, seeds=seeds) == staff_matches | {
        ("secret", "made-up-1")
    }


def test_redact_handles_edge_case_rows(spark):
    pathological_text = "a" * 300_000 + " " + "1 " * 150_000 + "x@" + "b-" * 50_000
    cases = [
        (1, "\ufeff😀 a@example.com, é 10.0.0.1", "\ufeff😀 <email>, é <ip>"),
        (1, "reused id b@example.com.", "reused id <email>."),
        (2, "me@10.0.0.1.example+1 555 0100 100!", "<email><phone>!"),
        (2, "me@10.0.0.1.example+1 555 0100 100!", "<email><phone>!"),
        (None, "4111 1111 1111 1111", "<card>"),
        (None, "+1 (202) 555-0100 4111111111111111 10.0.0.1", "<phone> <card> <ip>"),
        (3, "In 1999, 300.1.1.1", None),
        (4, None, None),
        (5, "", None),
        (
            6,
            f"{pathological_text} {'c@example.com ' * 5_000}",
            f"{pathological_text} {'<email> ' * 5_000}",
        ),
    ]
    docs = create_df(
        spark, "doc_id long, text string, n_chars long", [(*c[:2], -1) for c in cases]
    )
    redacted_df = BootstrapConfig().redact(
        with_conflicting_columns(docs, "_key", "kind")
    )
    assert redacted_df.columns == ["doc_id", "text", "n_chars", "_key", "kind"]
    assert bag(redacted_df) == Counter(
        (doc_id, after or before, len(after) if after else -1, "mine", "mine")
        for doc_id, before, after in cases
    )


def test_find_returns_one_result_per_input_row(spark):
    rows = [(1, None), (None, "a@example.com"), (None, "a@example.com")]
    result_df = BootstrapConfig().find(
        with_conflicting_columns(texts(spark, rows), "spans", "key")
    )
    assert bag(result_df.selectExpr("doc_id", "size(spans)")) == {
        (1, 0): 1,
        (None, 1): 2,
    }
    assert BootstrapConfig().find(texts(spark, [])).count() == 0


def test_query_matches_reference_on_supplied_documents(spark):
    result_df = queries.personal_data_spans(spark, supplied("sf0.01"))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc in read_supplied_rows("documents"):
        row, spans = rows_by_id.pop(doc["doc_id"]), reference_spans(doc["text"])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_id
