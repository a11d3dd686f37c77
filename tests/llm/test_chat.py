"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from tallylake.llm.chat import ChatFormat, ChatTemplate
from tallylake.llm.tables import SCHEMAS
from tallylake.llm.tokens import vocabulary_file
from tests.llm.corpus import with_conflicting_columns
from tests.support import bag, create_df

TURNS_SCHEMA = SCHEMAS["conversations"]
FRAGMENTS = [
    *ChatTemplate().markers,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "<|endoftext|>",
    " ",
    "\n",
    "é😀",
]
ADVERSARIAL_TEXT = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join) | st.text()
)
ROLES = st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT


@pytest.fixture(scope="module")
def chat() -> ChatFormat:
    return ChatFormat.load(vocabulary_file("byte_bpe_50k.json"))


def reference_digest(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def collect_digests(chat: ChatFormat, formatted) -> Counter:
    return bag(
        chat.digests(formatted).drop("formatted_chars", "n_tokens", "loss_tokens")
    )


@settings(deadline=None, max_examples=300, database=None)
@given(turns=st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), min_size=1))
def test_text_and_roles_cannot_inject_turns(chat, turns):
    ids = np.concatenate([chat.encode(*turn)[0] for turn in turns])
    assert list(chat.template.parse(chat.render(ids))) == turns


def test_loss_mask_covers_assistant_text_and_optionally_end_marker(chat):
    ids, mask = chat.encode("assistant", "ok </s>")
    assert (chat.render(ids), chat.render(ids[mask])) == (
        r"[/INST]ok <\/s></s>",
        r"ok <\/s>",
    )
    assert not chat.encode("user", "hello")[1].any()
    ids, mask = ChatFormat(chat.encoder, ChatTemplate(train_on_end=True)).encode(
        "assistant", ""
    )
    assert chat.render(ids[mask]) == "</s>"


def test_encodes_tokenizer_special_token_as_plain_text(chat):
    assert (
        chat.encoder.vocabulary_size - 1
        not in chat.encode("user", "a <|endoftext|>")[0]
    )


@pytest.mark.parametrize("end", ["[INST]", "[INST]!", "<[>", "#", "<\\s>"])
def test_rejects_ambiguous_markers(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)


def test_edge_case_rows_round_trip(spark, chat):
    long_text = "many wörds " * 50_000
    rows = [
        (1, 10, "assistant", long_text),
        (1, 9, "user", None),
        (1, None, None, "last"),
    ]
    rows += [(2, 0, "user", "b"), (2, 0, "assistant", "<"), (2, 0, "assistant", "<")]
    rows += [
        (None, 0, "tool", ""),
        (None, 1, "assistant", "<"),
        (None, 2, "assistant", "\\/s>"),
    ]
    formatted = chat.format(
        with_conflicting_columns(
            create_df(spark, TURNS_SCHEMA, rows), "ids", "start", "end"
        )
    )
    assert collect_digests(chat, formatted) == Counter(
        [
            reference_digest(1, [("user", ""), ("assistant", long_text), ("", "last")]),
            reference_digest(
                2, [("assistant", "<"), ("assistant", "<"), ("user", "b")]
            ),
            reference_digest(
                None, [("tool", ""), ("assistant", "<"), ("assistant", "\\/s>")]
            ),
        ]
    )
    assert not collect_digests(chat, chat.format(create_df(spark, TURNS_SCHEMA, [])))


@pytest.mark.parametrize("vocabulary_size", [2**16 - 6, 2**16 - 5])
def test_token_ids_round_trip_at_16_bit_boundary(spark, tmp_path, vocabulary_size):
    vocabulary = {f"w{n}": n for n in range(vocabulary_size)}
    Tokenizer(WordLevel(vocabulary, unk_token="w0")).save(str(tmp_path / "words.json"))
    turns = [(1, 0, "user", "w32767"), (1, 1, "assistant", "w32768")]
    formatted = ChatFormat.load(str(tmp_path / "words.json")).format(
        create_df(spark, TURNS_SCHEMA, turns)
    )
    end_id, user_id, assistant_id = (vocabulary_size + offset for offset in (0, 4, 5))
    assert formatted.first().input_ids == [
        user_id,
        32767,
        end_id,
        assistant_id,
        32768,
        end_id,
    ]
    assert dict(formatted.dtypes)["input_ids"] == "array<int>"


def test_splits_long_conversation_into_bounded_parts(spark, chat):
    turns = [(["user", "assistant"][n % 2], f"turn {n}") for n in range(3_000)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)][::-1] + [
        (2, 0, "user", "hi")
    ]
    formatted = chat.format(create_df(spark, TURNS_SCHEMA, rows), part_tokens=1_000)
    parts = sorted(
        formatted.filter("conv_id = 1").selectExpr("start", "size(input_ids)").collect()
    )
    assert [start for start, _ in parts] == [
        0,
        *np.cumsum([size for _, size in parts[:-1]]),
    ]
    assert max(size for _, size in parts) < 1_010
    assert collect_digests(chat, formatted) == Counter(
        [reference_digest(1, turns), reference_digest(2, [("user", "hi")])]
    )
