"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a suffix automaton, and each document's words are matched against it
map-side. The corpus is not shuffled unless the benchmark needs multiple shards.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, octet_length, sha2, xxhash64

from tallylake.llm.columns import unique_column_name, with_text
from tallylake.llm.suffix_automaton import SuffixAutomaton
from tallylake.llm.workers import apply_row_udf
from tallylake.operators.joins import join_dimension
from tallylake.operators.ordered import SlicedScan
from tallylake.workspace import materialize

Span = tuple[int, int]

_NORMALIZATION_TABLE = bytes(
    c if c >= 128 or chr(c).isalnum() else ord(" ") for c in bytes(range(256)).lower()
)
_WORD = re.compile(rb"[^ ]+")
_FINDING_TYPE = (
    "struct<n_words: long, n_hit: long, longest_match: long, item_ids: array<string>,"
    " spans: array<struct<start: long, end: long>>, contaminated: boolean, cut_text: string,"
    " cut_leaks: boolean>"
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for detecting benchmark contamination.

    A word is matched if it lies in a ``window``-word n-gram shared with an item, or in a full match
    of a shorter item. A document is contaminated if its fraction of matched words is at least
    ``coverage``.

    ``shard_bytes`` limits the item text broadcast at once, to within one item. A shard's automaton
    takes about sixty times as much memory in each Python worker. A larger benchmark gives the same
    results at the cost of one more pass over the corpus per shard.
    """

    window: int = 13
    coverage: Fraction = Fraction(1, 20)
    shard_bytes: int = 4 * 1024 * 1024


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Check ``docs`` (``doc_id``, ``text``) for overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` (the most consecutive matched
    words shared with one item), ``item_ids`` (as sorted strings), ``spans`` (zero-based word
    positions, end exclusive), ``contaminated`` and ``cut_text`` (the text with its spans removed;
    null if it has none).

    Null and empty texts have no words in either input, and texts are never truncated. Duplicate
    documents each get a row. Items that share an id are listed once, and an item with a null id is
    matched but not listed. An empty benchmark matches nothing, and empty ``docs`` returns no rows.
    Other columns are ignored.
    """
    checked_docs, finding_col = _with_findings(
        docs.select("doc_id", "text"),
        _shard_benchmark(benchmark, thresholds),
        thresholds,
    )
    return checked_docs.select("doc_id", f"{finding_col}.*").drop("cut_leaks")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop contaminated documents and remove the matched spans from the rest.

    Removing a span can join the words around it into a new matching n-gram. Such documents are also
    dropped, so the result contains no matches.

    All columns are preserved. Documents without matches, including null texts, are left unchanged.
    """
    shard_dfs = _shard_benchmark(benchmark, thresholds)
    checked_docs, finding_col = _with_findings(docs, shard_dfs, thresholds)
    finding = col(finding_col)
    cleaned_docs = with_text(
        checked_docs.filter(~finding.contaminated & ~finding.cut_leaks),
        finding.cut_text,
    )
    if len(shard_dfs) == 1:
        return cleaned_docs.drop(finding_col)
    # Edited texts were only checked against the last shard, so recheck just those against the rest.
    edited_col = unique_column_name(docs, "was_cut")
    cleaned_docs = materialize(
        cleaned_docs.withColumn(edited_col, finding.n_hit > 0).drop(finding_col)
    )
    rechecked_docs, finding_col = _with_findings(
        cleaned_docs.filter(col(edited_col)), shard_dfs[:-1], thresholds
    )
    verified_docs = rechecked_docs.filter(col(finding_col).n_hit == 0).drop(finding_col)
    return cleaned_docs.filter(~col(edited_col)).union(verified_docs).drop(edited_col)


def _with_findings(
    docs: DataFrame, shard_dfs: list[DataFrame], thresholds: ContaminationThresholds
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a findings column added, and the name of that column.

    For every shard but the last, only the hits are materialized. The last pass merges those in and
    sets ``cut_leaks`` if one of the last shard's n-grams occurs in ``cut_text``.
    """
    finding_col, digest_col, prior_hits_col = (
        unique_column_name(docs, s) for s in ("finding", "digest", "earlier")
    )
    docs = docs.withColumn(digest_col, sha2("text", 256))
    shards = (
        _BenchmarkShard(list(map(tuple, df.collect())), thresholds.window)
        for df in shard_dfs
    )
    shard, shard_hits = next(shards), []
    for next_shard in shards:
        hits = docs.select(
            digest_col,
            _build_findings_column(docs, shard, thresholds).alias(finding_col),
        )
        hit = col(finding_col).dropFields("cut_text").alias(finding_col)
        hits = hits.filter(col(finding_col).n_hit > 0).select(digest_col, hit)
        shard_hits.append(materialize(hits.distinct()))
        shard = next_shard
    if not shard_hits:
        return (
            docs.drop(digest_col).withColumn(
                finding_col, _build_findings_column(docs, shard, thresholds)
            ),
            finding_col,
        )
    hits = reduce(DataFrame.union, shard_hits).groupBy(digest_col)
    docs = join_dimension(
        docs,
        hits.agg(collect_list(finding_col).alias(prior_hits_col)),
        digest_col,
        "left",
    )
    checked_docs = docs.withColumn(
        finding_col, _build_findings_column(docs, shard, thresholds, prior_hits_col)
    )
    return checked_docs.drop(digest_col, prior_hits_col), finding_col


def _shard_benchmark(
    benchmark: DataFrame, thresholds: ContaminationThresholds
) -> list[DataFrame]:
    """Split the benchmark into one or more shards by size, without collecting any items."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    item_bytes = octet_length("text")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= thresholds.shard_bytes:
        return [items]
    order_by = [xxhash64("item_id", "text")]
    items_with_offsets = materialize(
        SlicedScan().running_totals(items.distinct(), order_by, end=item_bytes)
    )
    shard_id = floor((col("end") - 1) / thresholds.shard_bytes)
    shard_ids = items_with_offsets.select(shard_id).distinct().collect()
    return [
        items_with_offsets.filter(shard_id == row[0]).drop("end") for row in shard_ids
    ]


def _build_findings_column(
    docs: DataFrame,
    shard: _BenchmarkShard,
    thresholds: ContaminationThresholds,
    *prior_hits_cols: str,
) -> Column:
    broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)

    def check_document(text: str | None, prior_hits: list[dict] | None = None) -> tuple:
        words = _words(text)
        spans, item_ids, longest_match = broadcast_shard.value.search(words)
        for hit in prior_hits or ():
            spans += [(span["start"], span["end"]) for span in hit["spans"]]
            item_ids.update(hit["item_ids"])
            longest_match = max(longest_match, hit["longest_match"])
        if not spans:
            return len(words), 0, 0, [], [], False, None, False
        spans = _merge_spans(spans)
        n_hit = sum(end - start for start, end in spans)
        contaminated = n_hit >= thresholds.coverage * len(words)
        sorted_ids = sorted(item_ids - {None})
        cleaned_text = _cut(text, spans)
        still_matches = not contaminated and bool(
            broadcast_shard.value.search(_words(cleaned_text))[0]
        )
        return (
            len(words),
            n_hit,
            longest_match,
            sorted_ids,
            spans,
            contaminated,
            cleaned_text,
            still_matches,
        )

    return apply_row_udf(
        docs.sparkSession, check_document, _FINDING_TYPE, "text", *prior_hits_cols
    )


@dataclass
class _BenchmarkShard:
    """A shard of ``(item_id, text)`` items, broadcast as raw text and indexed once per worker."""

    items: list[tuple[str | None, str]]
    window: int

    def search(self, words: list[bytes]) -> tuple[list[Span], set[str | None], int]:
        """Return the matched n-gram spans, their item ids and the length of the longest match."""
        automaton, ngrams_by_state, item_ids_by_ngram, min_size = self._index
        spans = []
        matched_ngrams = set()
        longest_match = 0
        for end, length, state in automaton.matches(words, min_size):
            for ngram in ngrams_by_state[state]:
                if length >= ngram[1]:
                    spans.append((end - ngram[1], end))
                    matched_ngrams.add(ngram)
                    longest_match = max(
                        longest_match, length if length >= self.window else ngram[1]
                    )
        return (
            spans,
            set().union(*(item_ids_by_ngram[ngram] for ngram in matched_ngrams)),
            longest_match,
        )

    @cached_property
    def _index(self) -> tuple[SuffixAutomaton, list[tuple], dict[tuple, set], int]:
        """The automaton, candidate n-grams per state, item ids per n-gram and minimum n-gram size.

        An n-gram is keyed by ``(state, size)``. Each state also inherits the n-grams that end in
        its suffix-link ancestors.
        """
        items = [
            (item_id, words) for item_id, text in self.items if (words := _words(text))
        ]
        automaton = SuffixAutomaton(words for _, words in items)
        states = automaton.shortest_first()

        last_ngram_state = list(range(len(automaton.link)))
        for state in states:
            if automaton.longest[automaton.link[state]] >= self.window:
                last_ngram_state[state] = last_ngram_state[automaton.link[state]]
        item_ids_by_ngram = defaultdict(set)
        for item_id, words in items:
            size = min(self.window, len(words))
            for _, _, state in automaton.matches(words, size):
                item_ids_by_ngram[last_ngram_state[state], size].add(item_id)

        ngrams_by_state: list[tuple] = [()] * len(automaton.link)
        for ngram in item_ids_by_ngram:
            ngrams_by_state[ngram[0]] += (ngram,)
        for state in states:
            ngrams_by_state[state] += ngrams_by_state[automaton.link[state]]
        return (
            automaton,
            ngrams_by_state,
            item_ids_by_ngram,
            min((size for _, size in item_ids_by_ngram), default=1),
        )


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMALIZATION_TABLE).split()


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _cut(text: str, spans: list[Span]) -> str:
    """Remove each span from ``text``, from the start of its first word to the end of its last."""
    raw = text.encode()
    word_offsets = [
        word.span() for word in _WORD.finditer(raw.translate(_NORMALIZATION_TABLE))
    ]
    starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
    ends = [*(word_offsets[start][0] for start, _ in spans), len(raw)]
    return b"".join(raw[start:end] for start, end in zip(starts, ends)).decode()
