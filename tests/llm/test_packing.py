from __future__ import annotations

import bisect
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallylake.llm import queries
from tallylake.llm.packing import assemble_sequences, chunk_documents, pack
from tallylake.llm.tokens import Encoder, vocabulary_file
from tests.llm.corpus import read_supplied_rows, texts, with_conflicting_columns
from tests.support import LARGE_DATA_SETTINGS, bag, create_df, settings, supplied


def check_sequence_lengths(packed_df: DataFrame, capacity: int) -> list[int]:
    """Assert that chunks are contiguous and within capacity; return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def reference_chunks(docs: list[tuple], capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(vocabulary_file(queries.PACKING_VOCABULARY))
    chunks = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks[
                doc_id,
                chunk_index,
                start,
                len(chunk),
                struct.pack(f"<{len(chunk)}I", *chunk),
            ] += 1
    return chunks


def create_lengths_df(spark, lengths: list) -> DataFrame:
    return create_df(spark, "length long", [(length,) for length in lengths])


def test_sliced_packing_matches_unsliced_and_approximates_best_fit_decreasing(spark):
    rng = random.Random(3)
    lengths = [min(64, 1 + int(rng.lognormvariate(2.8, 0.9))) for _ in range(2_000)] + [
        9
    ] * 1_000
    unsliced_df, sliced_df = (
        pack(create_lengths_df(spark, lengths), 64, slice_rows)
        for slice_rows in (100_000, 600)
    )
    assert check_sequence_lengths(sliced_df, 64) == check_sequence_lengths(
        unsliced_df, 64
    )
    assert sum(check_sequence_lengths(sliced_df, 64)) == sum(lengths)
    assert len(check_sequence_lengths(sliced_df, 64)) <= 1.01 * best_fit_decreasing(
        lengths, 64
    )


@pytest.mark.parametrize(
    "chosen", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_single_token_chunks_fill_sequences_to_capacity(spark, chosen):
    with settings(spark, chosen):
        packed_df = pack(create_lengths_df(spark, [1] * 5_000), slice_rows=2_000)
        assert check_sequence_lengths(packed_df, 2048) == [904, 2048, 2048]


def test_edge_case_documents_are_chunked_and_assembled_without_loss(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (3, "a " * 15),
        (4, "b " * 16),
        (None, "x y"),
    ]
    rows.append((5, "Very lông text. " * 2_000))
    encoder = Encoder.load(vocabulary_file(queries.PACKING_VOCABULARY))
    chunks_df = chunk_documents(
        with_conflicting_columns(texts(spark, rows), "length", "ids"),
        encoder,
        capacity=16,
    )
    packed_df = pack(
        with_conflicting_columns(chunks_df, "_piece", "size", "offset"), capacity=16
    )
    assert bag(packed_df.select(*chunks_df.columns)) == reference_chunks(rows, 16)
    assert set(bag(packed_df.select("_piece", "size"))) == {("mine", "mine")}

    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(
        len(ids) // 4 for ids in sequences.values()
    ) == check_sequence_lengths(packed_df, 16)
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)


def test_pack_handles_empty_input_and_invalid_lengths(spark):
    assert not bag(pack(create_lengths_df(spark, [])))
    assert set(bag(pack(create_lengths_df(spark, [None, 0])))) == {
        (None, None, None),
        (0, None, None),
    }
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack(create_lengths_df(spark, [2**40]))


def test_query_matches_reference_on_supplied_documents(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_supplied_rows("documents", "sf0.001")
    ]
    expected = Counter(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 2048)
    )
    packed_df = queries.packed_sequences(spark, supplied("sf0.001"))
    assert bag(packed_df.drop("sequence_id", "offset")) == expected
    assert len(check_sequence_lengths(packed_df, 2048)) <= 1 + best_fit_decreasing(
        [row[3] for row in expected], 2048
    )
