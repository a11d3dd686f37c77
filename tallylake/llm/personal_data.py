"""Detect and redact personal data (PII) by bootstrapping, using only built-in Spark functions.

Regex rules find emails, IP addresses, card numbers and phone numbers in standard formats. These are
the seeds. The one or two words before an identifier, such as ``tel:`` or ``me at``, are its context
patterns, and patterns and identifiers form a bipartite graph over the whole corpus. A pattern is
trusted when most of its distinct identifiers are known to be of one kind. That label then
propagates to its other identifiers, which no rule would find, and from them to further patterns.
See Pantel and Pennacchiotti, "Espresso", ACL 2006.

Texts are not truncated, and offsets are 0-based code point positions with an exclusive end. Null or
empty texts have no spans, and empty input returns no rows. If two kinds tie for a value, the one
that sorts last is chosen. Duplicate texts add no evidence, since only distinct identifiers count.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import count, islice, starmap

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    create_map,
    decode,
    desc,
    encode,
    explode,
    forall,
    inline,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)

from tallylake.functions.text import unicode_lower
from tallylake.llm.columns import document_key, unique_column_name, with_text
from tallylake.operators.joins import join_dimension
from tallylake.workspace import materialize, materialize_and_measure

# Standard formats. The look-behinds and possessive quantifiers do not change what matches; they
# keep matching linear and avoid stack overflows on very long runs of letters or digits.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# The rules match two adjacent numbers as one, which then fails validation. These regexes do not.
_STRICT_FORMS = {
    "card": r"[0-9](?<![0-9]{2})[0-9]{15,}+",
    "phone": r"\+[0-9]{1,3} ?\([0-9]{1,4}\) ?[0-9]++(?:-[0-9]++)++",
}
# Patterns that label the value after them. Their identifiers are seeds too. ":" also covers "=".
SEED_PATTERNS = {
    "account number:": "account",
    "api key:": "secret",
    "iban:": "account",
    "passport number:": "identity",
    "password:": "secret",
    "secret:": "secret",
    "ssn:": "identity",
    "token:": "secret",
}

# Candidate identifiers: groups of digits, or a word containing a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}._@+/-])(?:[(+]?[0-9]++(?:[ ().-]{1,2}[0-9]++)++"
    r"|(?=[A-Za-z._+/-]*+[0-9@])[A-Za-z0-9@+])(?:[._@+/-]?[A-Za-z0-9])*+"
)
_MIN_CANDIDATE_LENGTH = 6
_PREFILTER_PATTERN = "[0-9@]"
_CONTEXT_CHARS = 60
_CONTEXT_PATTERN = (
    r"(?<!\p{L})(?:(\p{L}++)[^\p{L}\p{N}\n]{1,3})?(\p{L}++)([^\p{L}\p{N}\n]{0,6})\z"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how far labels propagate from the seeds.

    A pattern's confidence is the summed confidence of its identifiers of one kind, divided by its
    total identifier count plus the smoothing term ``doubt``. A pattern that reaches
    ``min_confidence`` is trusted and propagates its confidence to its identifiers. Confidence
    decays with each iteration, and propagation stops when no new pattern is trusted, or after
    ``generations`` iterations if that is set.
    """

    min_confidence: float = 0.7
    doubt: float = 2.0
    generations: int | None = None
    seed_patterns: Mapping[str, str] = field(default_factory=SEED_PATTERNS.copy)

    def find(self, docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for each row of ``docs``, including duplicate rows.

        Each span has ``start``, ``end``, ``kind``, ``by_rule`` and ``confidence``, and spans are
        sorted by those fields. They may overlap. ``seeds`` can supply additional known identifiers
        as ``value`` and ``kind``. Other columns are ignored.
        """
        span = struct("start", "end", "kind", "by_rule", "confidence")
        by_document = self._spans(docs, seeds).groupBy("key")
        spans_df = by_document.agg(sort_array(collect_set(span)).alias("spans"))
        joined_df = docs.select("doc_id", document_key().alias("key")).join(
            spans_df, "key", "left"
        )
        return joined_df.select("doc_id", coalesce("spans", array()).alias("spans"))

    def redact(self, docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
        """Replace each span in ``docs`` with a placeholder for its kind, such as ``<email>``.

        Overlapping spans are merged and take the kind of the first. All rows and columns are kept,
        and documents without spans are unchanged.
        """
        preceding_window = _preceding_rows_window("start", "end", "kind")
        spans_df = self._spans(docs, seeds).withColumn(
            "resume", coalesce(F.max("end").over(preceding_window), lit(0))
        )
        join_key, plan_col, redacted_col = (
            unique_column_name(docs, base_name)
            for base_name in ("key", "plan", "edited")
        )
        edits = sort_array(collect_list(struct("start", "resume", "kind"))).alias(
            "edits"
        )
        plans_df = spans_df.groupBy(col("key").alias(join_key)).agg(
            struct(edits, F.max("end").alias("tail")).alias(plan_col)
        )
        # Texts without a digit or an at sign cannot contain a span, so they skip the join.
        may_contain_pii = coalesce(col("text").rlike(_PREFILTER_PATTERN), lit(False))
        joined_df = (
            docs.filter(may_contain_pii)
            .withColumn(join_key, document_key())
            .join(plans_df, join_key, "left")
        )
        redacted_df = joined_df.withColumn(
            redacted_col, when(isnotnull(plan_col), _apply_edits(col(plan_col)))
        )
        redacted_df = with_text(redacted_df, col(redacted_col)).drop(
            join_key, plan_col, redacted_col
        )
        return redacted_df.union(docs.filter(~may_contain_pii))

    def _spans(self, docs: DataFrame, seeds: DataFrame | None) -> DataFrame:
        mentions_df = materialize(_extract_mentions(docs))
        has_kind = col("kind").isNotNull()
        edges_df = mentions_df.select(
            explode("patterns").alias("pattern"), "value"
        ).distinct()
        edges_df = materialize(edges_df)
        all_seeds_df = mentions_df.filter(has_kind).select("value", "kind")
        if seeds is not None:
            all_seeds_df = all_seeds_df.union(seeds.select("value", "kind"))
        if self.seed_patterns:
            kind_by_pattern = create_map(
                *(lit(x) for pair in self.seed_patterns.items() for x in pair)
            )
            all_seeds_df = all_seeds_df.union(
                edges_df.select(
                    "value", try_element_at(kind_by_pattern, col("pattern"))
                )
            )
        labels_df = self._spread(
            edges_df, all_seeds_df.dropna().withColumn("confidence", lit(1.0))
        )

        spans_df = mentions_df.drop("patterns")
        inferred_df = join_dimension(
            spans_df.filter(~has_kind).drop("kind"), labels_df, "value"
        )
        return (
            spans_df.filter(has_kind)
            .withColumn("confidence", lit(1.0))
            .unionByName(inferred_df)
        )

    def _spread(self, edges: DataFrame, seeds: DataFrame) -> DataFrame:
        """Propagate seed labels through patterns; return ``value``, ``kind`` and ``confidence``."""
        degrees_df = edges.groupBy("pattern").agg(
            (F.count("*") + self.doubt).alias("weight")
        )
        labels_df = materialize(_select_most_confident_kinds(seeds))
        prev_trusted_count = 0
        for _ in islice(count(), self.generations):
            by_pattern_and_kind = join_dimension(edges, labels_df, "value").groupBy(
                "pattern", "kind"
            )
            support_df = by_pattern_and_kind.agg(
                F.sum("confidence").alias("support")
            ).join(degrees_df, "pattern")
            # Round so that floating-point summation order cannot push a pattern over the threshold.
            confidence = F.round(col("support") / col("weight"), 9)
            patterns_df = support_df.select(
                "pattern", "kind", confidence.alias("confidence")
            )
            trusted_df, metrics = materialize_and_measure(
                patterns_df.filter(col("confidence") >= self.min_confidence),
                patterns=F.count("*"),
            )
            if metrics["patterns"] == prev_trusted_count:
                break
            prev_trusted_count = metrics["patterns"]
            propagated_df = join_dimension(edges, trusted_df, "pattern").drop("pattern")
            labels_df = materialize(
                _select_most_confident_kinds(labels_df.unionByName(propagated_df))
            )
        return labels_df


def _select_most_confident_kinds(labels: DataFrame) -> DataFrame:
    """Return the highest-confidence kind for each value. Ties go to the kind that sorts last."""
    best = F.max(struct("confidence", "kind")).alias("best")
    return (
        labels.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid rule matches, plus strict-form matches and candidates that do not overlap them.

    Rule matches are flagged ``by_rule``, and candidates have a null ``kind``.
    Offsets are computed by splitting each text at its matches and taking a running total of the
    lengths of the matches and the gaps between them.
    """

    def build_search_spec(kind: str | None, regex: str) -> Column:
        by_rule = lit(regex == RULES.get(kind)).alias("by_rule")
        return struct(lit(kind).alias("kind"), by_rule, lit(regex).alias("regex"))

    search_specs = starmap(
        build_search_spec,
        [*RULES.items(), *_STRICT_FORMS.items(), (None, _CANDIDATE_PATTERN)],
    )
    prefiltered_df = docs.filter(col("text").rlike(_PREFILTER_PATTERN))
    texts_df = prefiltered_df.select(document_key().alias("key"), "text")
    matching_texts_df = texts_df.select("*", inline(array(*search_specs))).filter(
        regexp_like("text", "regex")
    )
    gap_match_pairs = arrays_zip(
        split("text", col("regex")).alias("gap"),
        regexp_extract_all("text", "regex", 0).alias("value"),
    )
    search_keys = ["key", "kind", "by_rule"]
    matches_df = matching_texts_df.select(
        *search_keys, posexplode(gap_match_pairs).alias("number", "step")
    ).select(
        *search_keys,
        "number",
        "step.value",
        (length("step.gap") + length("step.value")).alias("stride"),
        right("step.gap", lit(_CONTEXT_CHARS)).alias("context"),
    )
    matches_df = matches_df.dropna(subset="value").distinct().repartition("key")
    end = (
        F.sum("stride")
        .over(Window.partitionBy(*search_keys).orderBy("number"))
        .cast("int")
    )
    spans_df = matches_df.withColumn("end", end).withColumn(
        "start", col("end") - length("value")
    )

    by_rule = col("by_rule")
    prev_rule_end = F.max(when(by_rule, col("end"))).over(
        _preceding_rows_window("start", ~by_rule)
    )
    next_rule_start = F.min(when(by_rule, col("start"))).over(
        _preceding_rows_window(desc("start"))
    )
    overlaps_rule = (prev_rule_end > col("start")) | (next_rule_start < col("end"))
    valid_df = spans_df.filter(_is_valid(col("kind"), col("value"))).withColumn(
        "touches", overlaps_rule
    )
    mentions_df = valid_df.filter(by_rule | ~coalesce("touches", lit(False)))
    patterns = _extract_context_patterns(col("context")).alias("patterns")
    return mentions_df.select(*search_keys, "start", "end", "value", patterns)


def _preceding_rows_window(*sort_cols: Column | str) -> WindowSpec:
    return (
        Window.partitionBy("key")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "email", True)
        .when(kind == "ip", has_valid_octets)
        .when(kind == "card", length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(length(value) >= _MIN_CANDIDATE_LENGTH)
    )


def _passes_luhn(digits: Column) -> Column:
    """Return whether ``digits`` has a valid Luhn (mod 10) checksum."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

    terms = transform(split(reverse(digits), ""), compute_luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _extract_context_patterns(context: Column) -> Column:
    """Return the last unigram and bigram of ``context``, with normalised trailing punctuation."""
    lowered = unicode_lower(context)
    prev_word, last_word, punctuation = (
        regexp_extract(lowered, _CONTEXT_PATTERN, group) for group in (1, 2, 3)
    )
    suffix = (
        when(punctuation.rlike("[:=]"), ":")
        .when(punctuation.rlike("[.!?]"), ".")
        .otherwise("")
    )
    unigram = when(last_word != "", concat(last_word, suffix))
    return array_compact(
        array(unigram, when(prev_word != "", concat_ws(" ", prev_word, unigram)))
    )


def _apply_edits(plan: Column) -> Column:
    """Apply the edits in ``plan`` to ``text``, slicing it as UTF-32 for constant-time indexing."""
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def build_redacted_text(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            slice_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(byte_order_mark, slice_bytes), "UTF-32")

        def render_edit(edit: Column) -> Column:
            placeholder = concat(lit("<"), edit.kind, lit(">"))
            preceding_text = decode_slice(edit.resume, edit.start)
            return when(edit.start >= edit.resume, concat(preceding_text, placeholder))

        body = array_join(transform(plan.edits, render_edit), "")
        return concat(body, decode_slice(plan.tail, length("text")))

    # Pass the encoded text as a lambda argument so it is encoded once rather than once per edit.
    return transform(array(encode("text", "UTF-32")), build_redacted_text)[0]
