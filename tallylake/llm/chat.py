"""Format and tokenize conversations for fine-tuning.

Each text is encoded separately, and the template's markers are inserted as reserved token ids that
no text can produce. Markers that occur inside a text are also escaped, so the rendered string is as
unambiguous as the ids. The loss mask and each turn's token offset are computed with prefix sums.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    lit,
    md5,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from tallylake.llm.tokens import Encoder
from tallylake.llm.workers import map_partitions, apply_row_udf
from tallylake.operators.ordered import Scan, scan_groups

_ROLE_MARKERS = {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"}
_UINT16_ID_LIMIT = 2**16
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_tokens long, loss_tokens long"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template that renders each turn as its role marker, its text and ``end``.

    A role without a marker is written as text between the two ``other_role`` markers. The loss
    covers the texts of ``trained_role`` and, with ``train_on_end``, their end markers.
    """

    roles: Mapping[str, str] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    end: str = "</s>"
    trained_role: str = "assistant"
    train_on_end: bool = False

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.markers}
        can_overlap = any(first_chars & set(marker[1:]) for marker in self.markers)
        malformed = any(len(marker) < 2 or "\\" in marker for marker in self.markers)
        if (
            can_overlap
            or malformed
            or any(a.startswith(b) for a, b in _iter_adjacent_markers(self.markers))
        ):
            raise ValueError("markers must be unable to overlap, and hold no backslash")

    @cached_property
    def markers(self) -> tuple[str, ...]:
        """All markers, ordered by reserved token id."""
        return (self.end, *self.other_role, *self.roles.values())

    def escape(self, text: str) -> str:
        r"""Insert a backslash into each marker, including already escaped ones: ``<\/s>``."""
        return self._lookalike.sub(
            lambda match: match[0][0] + "\\" + match[0][1:], text
        )

    def unescape(self, text: str) -> str:
        return self._lookalike.sub(lambda match: match[0].replace("\\", "", 1), text)

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Yield the ``(role, text)`` turns of a rendered conversation."""
        role_by_marker = {marker: role for role, marker in self.roles.items()}
        parts = re.split(f"({'|'.join(map(re.escape, self.markers))})", rendered)
        for before, marker, after in zip(parts[::2], parts[1::2], parts[2::2]):
            if marker in role_by_marker:
                yield role_by_marker[marker], self.unescape(after)
            elif marker == self.other_role[1]:
                yield self.unescape(before), self.unescape(after)

    @cached_property
    def _lookalike(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(marker[0])}\\*{re.escape(marker[1:])}"
            for marker in self.markers
        )
        return re.compile("|".join(patterns))


@dataclass(frozen=True)
class ChatFormat:
    """A chat template paired with a lossless tokenizer. Reserved ids follow the vocabulary ids."""

    encoder: Encoder
    template: ChatTemplate = field(default_factory=ChatTemplate)

    @classmethod
    def load(
        cls, vocabulary_path: str, template: ChatTemplate | None = None
    ) -> ChatFormat:
        return cls(
            Encoder.load(vocabulary_path, specials_as_text=True),
            template or ChatTemplate(),
        )

    def format(self, turns: DataFrame, part_tokens: int = 262_144) -> DataFrame:
        """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into conversations.

        Returns ``conv_id``, ``start``, ``n_turns``, ``input_ids`` and ``loss_mask``. A conversation
        is one row unless it exceeds ``part_tokens``, in which case it is split into several rows at
        turn boundaries. ``start`` is the row's token offset within the conversation.

        A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation,
        and a null turn sorts last. Rows with the same turn are all kept, ordered by role and then
        by the MD5 of their text. Texts are never split or truncated, other columns are ignored, and
        empty input returns no rows.
        """
        spark = turns.sparkSession
        broadcast_format = spark.sparkContext.broadcast(self)
        # Shuffle ids as int16 when they fit in two bytes; the upper half wraps to negative values.
        use_int16 = (
            self.encoder.vocabulary_size + len(self.template.markers)
            <= _UINT16_ID_LIMIT
        )
        turn_schema = f"struct<ids: array<{'smallint' if use_int16 else 'int'}>, mask: array<boolean>>"

        def encode_turn(
            role: str | None, text: str | None
        ) -> tuple[np.ndarray, np.ndarray]:
            ids, mask = broadcast_format.value.encode(role, text)
            return ids.astype(np.int16) if use_int16 else ids, mask

        def encode_with_offsets(df: DataFrame, scan: Scan) -> DataFrame:
            encoded = apply_row_udf(spark, encode_turn, turn_schema, "role", "text")
            text_digest = unhex(md5(coalesce("text", lit(""))))
            tiebreaker = struct(coalesce("role", lit("")), text_digest)
            df = df.select(
                "conv_id", "turn", tiebreaker.alias("tie"), encoded.alias("encoded")
            )
            df = df.select("conv_id", "turn", "tie", "encoded.*")
            order_by = [asc_nulls_last("turn"), "tie"]
            return scan.running_totals(df, order_by, end=size("ids"))

        turns = turns.select(col("conv_id").cast("long"), "turn", "role", "text")
        encoded_turns = scan_groups(turns, ["conv_id"], encode_with_offsets)
        encoded_turns = encoded_turns.withColumn("start", col("end") - size("ids"))
        parts = encoded_turns.groupBy("conv_id", floor(col("start") / part_tokens)).agg(
            F.min("start").alias("start"),
            count("*").alias("n_turns"),
            sort_array(collect_list(struct("start", "ids", "mask"))).alias("turns"),
        )
        ids, mask = flatten("turns.ids"), flatten("turns.mask")
        if use_int16:
            ids = transform(
                ids, lambda token: token.cast("int").bitwiseAND(_UINT16_ID_LIMIT - 1)
            )
        return parts.select(
            "conv_id",
            "start",
            "n_turns",
            ids.alias("input_ids"),
            mask.alias("loss_mask"),
        )

    def digests(self, formatted: DataFrame) -> DataFrame:
        """Decode formatted conversations and compute checksums to audit them against their source.

        Returns, per ``conv_id``: ``n_turns``; ``turns_sha256``, over each role and text followed by
        a newline; ``loss_chars`` and ``loss_sha256``, over the unescaped text included in the loss;
        ``formatted_chars``, ``n_tokens`` and ``loss_tokens``. Each conversation is streamed row by
        row.
        """
        broadcast_format = formatted.sparkSession.sparkContext.broadcast(self)

        def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
            for conv_id, parts in groupby(rows, itemgetter(0)):
                yield conv_id, *broadcast_format.value._digest(
                    part[1:] for part in parts
                )

        sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
            "conv_id", "start"
        )
        return map_partitions(
            sorted_parts.select("conv_id", "input_ids", "loss_mask"),
            compute_digests,
            _DIGEST_SCHEMA,
        )

    def encode(
        self, role: str | None, text: str | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for one turn."""
        template = self.template
        if role in template.roles:
            header = [self._reserved(template.roles[role])]
        else:
            opening, closing = map(self._reserved, template.other_role)
            header = [opening, self._content(role), closing]
        segments = [*header, self._content(text), self._reserved(template.end)]
        *_, text_start, text_end, turn_end = np.cumsum(
            [len(segment) for segment in segments]
        )
        mask_deltas = np.zeros(turn_end + 1, np.int8)
        if role == template.trained_role:
            mask_deltas[text_start] += 1
            mask_deltas[turn_end if template.train_on_end else text_end] -= 1
        return np.concatenate(segments), mask_deltas[:-1].cumsum() > 0

    def render(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to the formatted string, with literal markers and texts still escaped."""
        return "".join(text for _, text in self._segments(ids))

    def _content(self, text: str | None) -> np.ndarray:
        return self.encoder.ids(self.template.escape(text or ""))

    def _reserved(self, marker: str) -> np.ndarray:
        return np.array(
            [self.encoder.vocabulary_size + self.template.markers.index(marker)], "i4"
        )

    def _segments(
        self, ids: np.ndarray, cuts: np.ndarray = ()
    ) -> Iterator[tuple[int, str]]:
        """Yield the offset and text of each marker and each span between markers or ``cuts``."""
        first_reserved_id = self.encoder.vocabulary_size
        marker_positions = np.flatnonzero(ids >= first_reserved_id)
        bounds = sorted(
            {0, len(ids), *marker_positions, *(marker_positions + 1), *cuts}
        )
        for start, end in zip(bounds, bounds[1:]):
            if ids[start] >= first_reserved_id:
                yield start, self.template.markers[ids[start] - first_reserved_id]
            else:
                yield start, self.encoder.decode(ids[start:end])

    def _digest(self, parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = n_tokens = loss_tokens = 0
        for ids, mask in parts:
            segments = list(
                self._segments(ids, cuts=np.flatnonzero(mask[1:] != mask[:-1]) + 1)
            )
            rendered = "".join(text for _, text in segments)
            for role, text in self.template.parse(rendered):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                self.template.unescape(text) for start, text in segments if mask[start]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            n_chars += len(rendered)
            n_tokens += len(ids)
            loss_tokens += int(mask.sum())
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
            n_tokens,
            loss_tokens,
        )


def _iter_adjacent_markers(markers: tuple[str, ...]) -> Iterator[tuple[str, str]]:
    """Pair each marker with its predecessor in sort order, which suffices to detect prefixes."""
    sorted_markers = sorted(markers)
    return zip(sorted_markers[1:], sorted_markers)
