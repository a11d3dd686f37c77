"""The documents and the email address in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallylake.llm.queries import PACKING_VOCABULARY
from tallylake.llm.tables import SCHEMAS, read_table
from tallylake.llm.tokens import vocabulary_file
from tallylake.workspace import materialize
from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import arrow_table, bag

ITEM_TEXT = " ".join(f"question{letter}" for letter in "abcdefghijklmnopqrst")


def write_corpus(data_dir, documents: list[tuple]) -> str:
    rows = [
        (doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in documents
    ]
    pq.write_table(
        arrow_table(SCHEMAS["documents"], rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        arrow_table(SCHEMAS["benchmark"], [(1, ITEM_TEXT)]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture
def documents() -> list[tuple]:
    rng = random.Random(11)
    clean_docs = [
        (n, generate_prose(rng, 80, lang), lang)
        for n, lang in enumerate(["en", "fr"] * 15)
    ]
    return [
        *clean_docs,
        clean_docs[0],
        (100, None, "en"),
        (101, "", None),
        (102, "123 456", "en"),
        (200, clean_docs[2][1].replace(" ", "  "), "en"),
        (300, f"{generate_prose(rng, 80)} {ITEM_TEXT}", "en"),
        (301, f"{generate_prose(rng, 5_000)} {ITEM_TEXT}", "en"),
        (400, f"{generate_prose(rng, 80)} ann@example.com", None),
        (None, generate_prose(rng, 80), "en"),
    ]


def test_each_stage_changes_only_expected_rows(spark, tmp_path, documents):
    data_dir = write_corpus(tmp_path, documents)
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "score", "key", "length", "_key"
    )
    text_by_id = {doc_id: text for doc_id, text, _ in documents}
    expected_changes = [
        ([100, 101, 102], {}),
        ([0, 200], {}),
        ([300, 301], {301: text_by_id[301].removesuffix(ITEM_TEXT)}),
        ([400], {400: text_by_id[400].replace("ann@example.com", "<email>")}),
    ]
    for (_, stage), (affected_ids, updated_texts) in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        result_df = materialize(stage(spark, docs, data_dir))
        assert result_df.dtypes == docs.dtypes
        before, after = bag(docs), bag(result_df)
        assert sorted(row[0] for row in (before - after).elements()) == affected_ids
        assert {row[0]: row[1] for row in after - before} == updated_texts
        assert all(row[4] == len(row[1]) for row in after)
        docs = result_df

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert bag(packed_df.filter("piece = 0").select("doc_id")) == bag(
        docs.select("doc_id")
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("simhash_near_dedup", [1, 3, None]),
        ("benchmark_decontamination", [1, 2, 3, 3, None]),
        ("pii", [1, 2, 3, 3, None]),
        ("best_fit_packing", [1, 2, 3, 3, *[None] * 49]),
    ],
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, ids
):
    rows = [
        (1, None, None),
        (2, "", "en"),
        *[(3, "twice", "en")] * 2,
        (None, "a " * 100_000, "en"),
    ]
    data_dir = write_corpus(tmp_path, rows)
    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), "leads", "offset", "_plan"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)


def test_interrupted_run_resumes_and_sequences_match_cleaned_text(
    spark, tmp_path, documents, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path / "output")
    data_dir = write_corpus(tmp_path, documents)
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.write_training_data(spark, data_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    tables = corpus_pipeline.write_training_data(
        spark, data_dir, output_dir, resume=True
    )

    cleaned_docs = tables["pii"].select("doc_id", "text").collect()
    assert Counter(doc_id for doc_id, _ in cleaned_docs) == Counter(
        [*range(30), 301, 400, None]
    )
    tokenizer = Tokenizer.from_file(vocabulary_file(PACKING_VOCABULARY))
    expected = Counter()
    for doc_id, text in cleaned_docs:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, *ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        )
    assert expected == Counter(
        (doc_id, *chunk.tolist())
        for row in tables["sequences"].collect()
        for doc_id, chunk in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert bag(corpus_pipeline.run(spark, write_corpus(tmp_path, []))) == Counter()
