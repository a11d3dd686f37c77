from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallylake.llm import queries, simhash
from tallylake.llm.simhash import SimHash
from tallylake.llm.vantage_tree import VantageTree
from tests.llm.corpus import (
    generate_prose,
    read_supplied_rows,
    texts,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_SETTINGS, bag, create_df, settings, supplied


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_within_hamming_distance(a: int, b: int, max_bits: int = 2) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= max_bits


def reference_groups(docs: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    groups: list[set[int]] = []
    for _, value in fingerprints:
        connected = [
            group
            for group in groups
            if any(is_within_hamming_distance(value, other) for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            {value}.union(*connected)
        ]
    canonical_ids = {
        value: min(
            (k for k, v in fingerprints if v in group and k is not None), default=None
        )
        for group in groups
        for value in group
    }
    return Counter(
        (doc_id, value, canonical_ids[value]) for doc_id, value in fingerprints
    )


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Return chained near-duplicates, a heavily duplicated text, unrelated texts and edge cases."""
    rng = random.Random(2)
    words = generate_prose(rng, 400).split()
    near_duplicates = []
    for _ in range(40):
        words[rng.randrange(400)] = generate_prose(rng, 1)
        near_duplicates.append(" ".join(words))
    edge_cases = [
        None,
        "",
        " \t\n",
        "one",
        "ONE\x0btwo",
        "one two",
        "É a\xa0b c",
        "é a\xa0b c",
    ]
    all_texts = (
        near_duplicates
        + ["the same text again"] * 60
        + [generate_prose(rng, 30) for _ in range(50)]
        + edge_cases
    )
    rng.shuffle(all_texts)
    rows = list(enumerate(all_texts))
    return rows + [rows[0], (1, "a reused id"), (None, "no id at all"), (None, "one")]


def test_groups_match_brute_force(spark, docs):
    with settings(spark, LARGE_DATA_SETTINGS):
        df = with_conflicting_columns(texts(spark, docs), "fingerprint", "key")
        results = bag(SimHash(shard_size=20).groups(df))
    unsigned = Counter(
        (doc_id, value % 2**64, canonical_id)
        for doc_id, value, canonical_id in results.elements()
    )
    assert unsigned == reference_groups(docs)
    assert (
        len({value for _, value, _ in results})
        > len({canonical_id for _, _, canonical_id in results}) + 10
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c d"),
        (2, "A  b c\nd"),
        (2, "A  b c\nd"),
        (None, "a b c d"),
        (2, "reused id"),
    ]
    rows += [(None, "no id"), (None, "no id"), (5, None), (6, "")]
    deduplicated_df = SimHash().deduplicate(
        with_conflicting_columns(texts(spark, rows), "_key", "_copy")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "_key", "_copy"]
    expected = [(2, "A  b c\nd"), (2, "reused id"), (None, "no id"), (5, None)]
    assert bag(deduplicated_df) == Counter((*row, "mine", "mine") for row in expected)


@pytest.mark.parametrize("bits", [2, 3])
def test_finds_all_pairs_across_shard_boundaries(spark, bits):
    rng, fingerprints = random.Random(bits), set()
    for cluster_size in [500, *[4] * 200]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(0, 64, 3), rng.randint(0, 3))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    df = create_df(
        spark, "fingerprint long", [(value,) for value in [*fingerprints, None]]
    )
    expected = Counter(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and is_within_hamming_distance(a, b, bits)
    )
    assert bag(SimHash(max_bits=bits, shard_size=150).pairs(df)) == expected


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(0).integers(-(2**63), 2**63, 30_000)
    tree = VantageTree(points, leaf_size=32)
    visits = sum(len(positions) for _, positions in tree.route(points[:200], reach=2))
    assert visits / 200 < 0.05 * tree.leaves


def test_forest_flush_at_node_limit_preserves_connectivity(monkeypatch):
    monkeypatch.setattr(simhash, "_FOREST_NODES", 3)
    star_edges = list(
        simhash._reduce_to_star_edges([(3, 4), (2, 3), (1, 2), (4, 5), (4, 5), (8, 9)])
    )
    assert sorted(star_edges) == [(1, 2), (1, 3), (1, 4), (4, 5), (8, 9)]


def test_fingerprint_does_not_truncate_long_text():
    text = "a " * 70_000 + "b " * 80_000
    assert SimHash().fingerprint(text) % 2**64 == xxh64_intdigest(b"b b b", 42)


def test_deduplicate_handles_empty_input(spark):
    assert not bag(SimHash().deduplicate(texts(spark, [])))


def test_query_matches_reference_on_supplied_documents(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_supplied_rows("documents", "sf0.001")
    ]
    expected = Counter(
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in reference_groups(rows)
    )
    assert bag(queries.near_duplicate_groups(spark, supplied("sf0.001"))) == expected
