from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import queries
from tallylake.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from tallylake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import assert_matches_definition, texts, with_conflicting_columns
from tests.support import bag, create_df, physical_plan

ITEMS_SCHEMA = "item_id long, text string"
ITEM_TEXT = " ".join(f"q{n}" for n in range(20))


def brute_force_overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    def tokenize(value: str | None) -> list[str]:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ((key, tokenize(value)) for key, value in items):
        size = min(window, len(item))
        ngrams = (
            [item[i : i + size] for i in range(len(item) - size + 1)] if item else []
        )
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    item_ids_csv = ",".join(sorted(map(str, item_ids - {None})))
    return (
        len(words),
        len(hit_positions),
        item_ids_csv,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text("abc", max_size=8), max_size=4), st.text("abcd", max_size=12))
def test_suffix_automaton_finds_longest_match_at_each_position(passages, text):
    def longest_match(end: int) -> int:
        return max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in p for p in [*passages, ""])
        )

    match_lengths = {
        end: length for end, length, _ in SuffixAutomaton(passages).matches(text, 1)
    }
    assert match_lengths == {
        end: n for end in range(1, len(text) + 1) if (n := longest_match(end))
    }


@pytest.mark.parametrize("shard_bytes", [ContaminationThresholds().shard_bytes, 250])
def test_contamination_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(1)

    def generate_text(max_words: int) -> str:
        words = rng.choices(["a", "B", "é", "É", "c1"], k=rng.randint(2, max_words))
        return "".join(word + rng.choice(" ,\n_") for word in words)

    items = [(n % 22, generate_text(14)) for n in range(25)]
    items += [(None, generate_text(6)), (30, None), (31, "?!"), (32, "solo"), items[0]]
    docs = [(n, generate_text(40)) for n in range(150)]
    docs += [docs[0], (0, "SOLO!"), (None, docs[1][1]), (200, None), (201, "")]
    contamination_df = find_contamination(
        with_conflicting_columns(texts(spark, docs), "n_hit", "_finding"),
        with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items), "end"),
        ContaminationThresholds(window=5, shard_bytes=shard_bytes),
    )
    columns = ["doc_id", "n_words", "n_hit"]
    actual_df = contamination_df.selectExpr(
        *columns, "concat_ws(',', item_ids)", "contaminated"
    )
    assert bag(actual_df) == Counter(
        (key, *brute_force_overlap(text, items, 5)) for key, text in docs
    )


def test_drops_contaminated_documents_and_removes_spans_below_threshold(spark):
    thirteen_words, twelve_words = (
        " ".join(ITEM_TEXT.split()[2 : 2 + n]) for n in (13, 12)
    )
    filler = "wörd " * 300_000
    rows = [
        (1, "x " * 247 + thirteen_words),
        (2, "x " * 248 + thirteen_words.upper() + "."),
        (3, twelve_words),
        (4, None),
        (5, filler + ITEM_TEXT),
    ]
    docs = create_df(
        spark, "doc_id long, text string, n_chars long", [(*row, -1) for row in rows]
    )
    clean_df = decontaminate(
        with_conflicting_columns(docs, "_finding"),
        create_df(spark, ITEMS_SCHEMA, [(1, ITEM_TEXT)]),
    )
    assert set(bag(clean_df)) == {
        (2, "x " * 248 + ".", 497, "mine"),
        (3, twelve_words, -1, "mine"),
        (4, None, -1, "mine"),
        (5, filler, len(filler), "mine"),
    }
    plan = physical_plan(clean_df, "simple").split("Initial Plan")[0]
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "shard_bytes", [ContaminationThresholds().shard_bytes, len(ITEM_TEXT)]
)
def test_drops_document_when_span_removal_creates_new_match(spark, shard_bytes):
    other = ITEM_TEXT.replace("q", "r")
    filler = "x " * 500

    def nest_text(outer: str, inner: str) -> str:
        return filler + " ".join([*outer.split()[:10], inner, *outer.split()[10:]])

    rows = [
        (1, nest_text(ITEM_TEXT, other)),
        (2, nest_text(other, ITEM_TEXT)),
        (3, filler + other),
        (4, None),
    ]
    docs = with_conflicting_columns(texts(spark, [*rows, rows[2]]), "_was_cut")
    items = create_df(spark, ITEMS_SCHEMA, [(1, ITEM_TEXT), (2, other)])
    clean_df = decontaminate(
        docs, items, ContaminationThresholds(shard_bytes=shard_bytes)
    )
    assert clean_df.columns == docs.columns
    assert bag(clean_df) == {(3, filler, "mine"): 2, (4, None, "mine"): 1}


def test_empty_tables(spark):
    assert (
        decontaminate(
            texts(spark, [(1, ITEM_TEXT)]), create_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert not bag(
        find_contamination(
            texts(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, ITEM_TEXT)])
        )
    )


def test_query_matches_reference_sql(spark):
    assert_matches_definition(spark, queries.benchmark_contamination)
