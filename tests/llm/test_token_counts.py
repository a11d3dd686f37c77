from __future__ import annotations

from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm import tokens
from tallylake.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deleted,
    inserted,
    compute_count_deltas,
)
from tallylake.llm.tokens import Encoder, vocabulary_file
from tallylake.sources import files
from tests.llm.corpus import with_conflicting_columns
from tests.support import bag, create_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
COUNTS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long, n_bytes long"
FRAGMENTS = [
    *" \n\t\xa0\x1c\x85'.,!µÉé́Σ中1",
    "  ",
    " ",
    "'s",
    "ab",
    "The",
    "<|endoftext|>",
    "😀",
]


@cache
def loaded(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder.load(vocabulary_file(name)), Tokenizer.from_file(
        vocabulary_file(name)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text())
def test_word_cache_does_not_change_token_ids(name, text):
    encoder, tokenizer = loaded(name)
    assert (
        encoder.ids(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert encoder._splits_at_spaces and encoder._words._shortcut


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 40)
    encoder = Encoder.load(vocabulary_file("byte_bpe_50k.json"))
    text = " ".join(f"word{n}" for n in range(500))
    assert encoder.decode(encoder.ids(text)) == text
    assert 0 < len(encoder._words) <= 40


def test_counts_tokens_for_every_row_without_truncation(spark):
    encoder, tokenizer = loaded("byte_bpe_50k.json")
    rows = [(1, "Hello wörld", "en", "a")] * 2
    rows += [
        (2, None, None, "a"),
        (None, "", "en", None),
        (3, "long text " * 50_000, "en", "a"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCS_SCHEMA, rows), "n_tokens", "tokenizer_version"
    )
    assert bag(count_tokens(docs, encoder)) == Counter(
        (
            doc_id,
            source,
            lang,
            encoder.version,
            1,
            len(tokenizer.encode(text)),
            len(text.encode()),
        )
        for doc_id, text, lang, source in ((a, b or "", c, d) for a, b, c, d in rows)
    )
    assert count_tokens(create_df(spark, DOCS_SCHEMA, []), encoder).count() == 0


def test_invalid_utf8_byte_counts_as_replacement_character(spark):
    encoder, tokenizer = loaded("byte_bpe_50k.json")
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql(
        "SELECT 1 AS doc_id, string(X'61FF') AS text, 'en' AS lang, 'a' AS source"
    )
    assert count_tokens(docs, encoder).first().n_tokens == len(
        tokenizer.encode("a\ufffd")
    )


def test_totals_reflect_inserts_deletes_and_updates(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    row_a = ("a", "en", "v1", 1, 10, 40)
    row_b = ("a", "en", "v1", 1, 5, 20)
    null_row = (None, None, "v1", 1, None, 0)
    updated_row = ("a", "de", "v2", 1, 7, 20)
    assert not bag(rollup.totals())

    rollup.commit(
        inserted(create_df(spark, COUNTS_SCHEMA, [row_a, row_b, row_b, null_row])), 0
    )
    assert set(bag(rollup.totals())) == {
        ("a", "en", "v1", 3, 20, 80),
        (None, None, "v1", 1, 0, 0),
    }
    rollup.commit(deleted(create_df(spark, COUNTS_SCHEMA, [row_b, null_row])), 1)
    rollup.commit(
        compute_count_deltas(
            create_df(spark, COUNTS_SCHEMA, [row_b]),
            create_df(spark, COUNTS_SCHEMA, [updated_row]),
        ),
        "2025/01-a",
    )
    rollup.commit(create_df(spark, COUNTS_SCHEMA, []), "empty")
    assert bag(rollup.totals()) == Counter([row_a, updated_row])
    assert rollup.batches() == ["0", "1", "2025/01-a", "empty"]


def test_batch_commits_exactly_once_after_crash_and_replay(
    spark, tmp_path, monkeypatch
):
    row = ("a", "en", "v1", 1, 10, 40)
    changes = create_df(spark, COUNTS_SCHEMA, [row])

    def fail_marker_write(*_):
        raise OSError("lost before the marker")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_text", fail_marker_write)
        TokenRollup(spark, str(tmp_path)).commit(changes, 7)
    rollup = TokenRollup(spark, str(tmp_path))
    assert not bag(rollup.totals())
    assert [rollup.commit(changes, 7), rollup.commit(changes, 7)] == [True, False]
    assert bag(rollup.totals()) == Counter([row])
