"""Detect and redact PII, both in known formats and as identifiers recognised from their context.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex. They are the
*seeds* for Snowball-style bootstrapping (Agichtein and Gravano, 2000). The words next to each
mention are context *patterns*, which form a graph with the values they co-occur with. A pattern is
trusted if most of what it co-occurs with across the corpus is known PII. Other tokens in the same
context then become known too, and support further patterns in the next iteration. Callers can add
seeds that have no standard format, such as a sample of their own customer numbers.

Everything runs as DataFrame operations, without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.llm.expressions import array_sum, let
from rostersync.llm.tables import texts_by_id, deduplicate_by_id, store
from rostersync.operators.joins import skew_join, union_all

# The lookbehinds and possessive quantifiers do not change the matches. They keep Java's matcher
# linear and prevent stack overflows on very long runs of letters or digits.
SEED_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_REGEXES, DISCOVERED_KIND)

# Candidate identifiers are tokens of at least six characters that are not plain words.
_IDENTIFIER_HINT_REGEX = r"[0-9@_]|\.\p{L}"
_TOKEN_CHARACTER = r"[\p{L}0-9._@/+-]"
_CANDIDATE_REGEX = rf"(?<!{_TOKEN_CHARACTER})(?={_TOKEN_CHARACTER}*?(?:{_IDENTIFIER_HINT_REGEX})){_TOKEN_CHARACTER}{{5,}}[\p{{L}}0-9]"

_CONTEXT_CHARACTERS = 64
_BLOCK_CHARACTERS = 256
_MAX_BROADCAST_PHRASES = 2_000_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how aggressively identifiers are discovered.

    A pattern is trusted if it co-occurs with ``min_support`` distinct known values and reaches
    ``min_confidence``. A discovered value has at most ``decay`` times the weight of a seed. This and
    the number of ``iterations`` limit semantic drift from the seeds.

    Each unknown value penalises its pattern by ``unknown_weight``, from 0 to 1. If the seeds cover
    only a small fraction of the values of their kind, lower it to roughly that fraction.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    decay: float = 0.9
    iterations: int = 4
    unknown_weight: float = 1.0


def detect_pii(
    docs: DataFrame,
    config: BootstrapConfig | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans``, as structs of ``kind``, ``start`` and ``end``.

    Spans are ordered by ``KINDS``, then start. Offsets are 0-based code points with an exclusive end.
    Seeds are the leftmost non-overlapping matches of their kind, excluding those that fail validation.
    Seeds of different kinds may overlap; a discovered identifier never overlaps another span and is
    reported wherever it occurs.

    ``known`` supplies extra seeds in its ``value`` column. They are matched case-insensitively and
    reported as identifiers if they are tokens of at least six characters and not plain words. Nulls
    and duplicates have no effect.

    Null or empty text has no spans; long text is scanned in full. Rows with a null id are dropped, and
    rows that share an id are deduplicated to the maximum text. Duplicate texts add no support to a
    pattern. Empty input returns no rows. Extra columns are ignored regardless of name.
    """
    texts = texts_by_id(docs)
    spans = _find_spans(texts, config or BootstrapConfig(), known)
    return (
        texts.select("doc_id")
        .join(spans, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def redact(
    docs: DataFrame,
    config: BootstrapConfig | None = None,
    length_column: str | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, preserving all columns.

    Overlapping spans share the placeholder of the first. When a text changes, ``length_column`` is
    set to its new length. Rows without spans, including those with null text, are unchanged. Rows
    with a null id are dropped, and rows that share an id are deduplicated to the maximum row.
    """
    docs = deduplicate_by_id(docs)
    spans = store(
        _find_spans(docs.select("doc_id", "text"), config or BootstrapConfig(), known)
    )
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        spans, "doc_id", "left"
    )

    def with_text(text: Column) -> Column:
        row = F.col("row").withField("text", text)
        return (
            row.withField(length_column, F.length(text))
            if length_column in docs.columns
            else row
        )

    redacted_row = let(_mask_spans(F.col("row.text"), F.col("spans")), with_text)
    return joined.select(
        F.inline(
            F.array(
                F.when(F.col("spans").isNull(), F.col("row")).otherwise(redacted_row)
            )
        )
    )


def _find_spans(
    texts: DataFrame, config: BootstrapConfig, extra_seeds: DataFrame | None
) -> DataFrame:
    mentions = store(_extract_mentions(texts))
    seeds = mentions.where(F.col("kind") != DISCOVERED_KIND).select("value")
    if extra_seeds is not None:
        seeds = seeds.union(extra_seeds.select(F.lower(F.col("value").cast("string"))))
    known = _bootstrap_values(
        seeds, store(_build_pattern_graph(mentions, texts, config.min_support)), config
    ).select("value")
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    ranked_span = F.struct(
        rank.alias("rank"), F.struct("kind", "start", "end").alias("span")
    )
    pii_mentions = skew_join(mentions, known, "value")
    return pii_mentions.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(ranked_span))["span"].alias("spans")
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds and candidates that overlap no seed, each with its offsets, ``value`` and ``patterns``."""
    text = F.col("text")
    regexes = SEED_REGEXES | {DISCOVERED_KIND: _CANDIDATE_REGEX}
    matches = texts.where(text.rlike(_IDENTIFIER_HINT_REGEX)).select(
        "doc_id",
        F.inline(
            F.concat(
                *(_find_matches(text, kind, regex) for kind, regex in regexes.items())
            )
        ),
    )
    # Most matches are ordinary numbers. They are needed to compute offsets, but only their length is shuffled.
    patterns = _context_patterns(
        _context_words(F.col("before")), _context_words(F.col("after"))
    )
    mention = F.struct(
        F.lower("value").alias("value"),
        F.length("value").alias("length"),
        patterns.alias("patterns"),
    )
    validated = matches.select(
        *("doc_id", "kind", "number"),
        (F.col("gap") + F.length("value")).alias("advance"),
        F.when(_is_valid_match(F.col("kind"), F.col("value")), mention).alias(
            "mention"
        ),
    )
    # All windows below stay within one document, so they reuse this shuffle.
    running_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    with_offsets = (
        validated.repartition("doc_id")
        .withColumn("end", F.sum("advance").over(running_window).cast("int"))
        .withColumn("start", F.col("end") - F.col("mention.length"))
        .where(F.col("start").isNotNull())
    )
    is_seed = F.col("kind") != DISCOVERED_KIND
    doc_window = Window.partitionBy("doc_id")
    overlaps_previous = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    ) > F.col("start")
    overlaps_next = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    ) < F.col("end")
    overlaps_seed = (overlaps_previous | overlaps_next).eqNullSafe(True)
    mentions = with_offsets.withColumn("counts", is_seed | ~overlaps_seed).where(
        "counts"
    )
    return mentions.select(
        "doc_id", "kind", "start", "end", "mention.value", "mention.patterns"
    )


def _find_matches(text: Column, kind: str, regex: str) -> Column:
    """Return each match with its ``gap`` from the previous one, since Spark does not expose match offsets."""

    def with_context(values: Column) -> Column:
        def build_structs(gaps: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: F.struct(
                    F.lit(kind).alias("kind"),
                    i.alias("number"),
                    value.alias("value"),
                    F.length(gaps[i]).alias("gap"),
                    F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
                ),
            )

        return let(F.when(F.size(values) > 0, F.split(text, regex)), build_structs)

    return let(F.regexp_extract_all(text, F.lit(regex), 0), with_context)


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(
            kind == "ip",
            F.forall(
                F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
            ),
        )
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    return (
        array_sum(
            F.transform(
                F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
            )
        )
        % 10
        == 0
    )


def _context_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _phrase_hash(*words: Column) -> Column:
    """Hash consecutive words, or return null if the phrase extends beyond the text."""
    return F.when(words[0].isNotNull() & words[-1].isNotNull(), F.xxhash64(*words))


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's patterns from the preceding word, the two preceding words and the two following words."""
    last = F.try_element_at(before, F.lit(-1))
    second_last = F.try_element_at(before, F.lit(-2))
    first, second = F.get(after, 0), F.get(after, 1)
    phrases = [
        ("left", _phrase_hash(last)),
        ("left", _phrase_hash(second_last, last)),
        ("right", _phrase_hash(first, second)),
    ]
    return F.array(
        *(
            F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))
            for side, phrase in phrases
        )
    )


def _bootstrap_values(
    seeds: DataFrame, edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Expand the seeds iteratively and return each seed or discovered ``value`` with its ``confidence``."""
    known = seeds = store(
        seeds.distinct().withColumn("confidence", _to_decimal(F.lit(1)))
    )
    known_count = known.count()
    unknown_discount = (1 - config.unknown_weight) * (F.max("values") - F.count("*"))
    pattern_confidence = F.sum("confidence") / (
        F.max("fillers") - unknown_discount + 1.0
    )
    for _ in range(config.iterations):
        trusted_patterns = (
            skew_join(edges, known, "value")
            .groupBy("side", "phrase")
            .agg(F.count("*").alias("support"), pattern_confidence.alias("trust"))
            .where(
                (F.col("support") >= config.min_support)
                & (F.col("trust") >= config.min_confidence)
            )
        )
        error_probability = F.exp(F.sum(_to_decimal(F.log1p(-F.col("trust")))))
        edges_by_value = skew_join(edges, trusted_patterns, ["side", "phrase"]).groupBy(
            "value"
        )
        discovered = edges_by_value.agg(
            _to_decimal(config.decay * (1 - error_probability)).alias("confidence")
        )
        known = store(
            union_all(seeds, discovered)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        known_count, previous_count = known.count(), known_count
        if known_count == previous_count:
            break
    return known


def _to_decimal(number: Column) -> Column:
    """Cast to decimal so that sums are exact and results do not depend on task completion order."""
    return number.cast("decimal(12, 6)")


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, min_support: int
) -> DataFrame:
    """Build the edges between patterns and values, each with its pattern's ``values`` and ``fillers`` counts.

    ``fillers`` counts the distinct values plus every occurrence of the phrase without a value. Those
    occurrences distinguish "card number" from "of the", which may precede just as many card numbers.
    """
    cooccurrences = mentions.select("value", F.inline("patterns")).where(
        F.col("phrase").isNotNull()
    )
    edges = cooccurrences.groupBy("side", "phrase", "value").agg(
        F.count("*").alias("mentions")
    )
    patterns = store(
        edges.groupBy("side", "phrase")
        .agg(F.count("*").alias("values"), F.sum("mentions").alias("filled"))
        .where(F.col("values") > min_support)
    )
    unfilled_count = F.greatest(F.col("occurrences") - F.col("filled"), F.lit(0))
    pattern_counts = patterns.join(
        _count_phrases(texts, patterns.select("phrase")), "phrase", "left"
    )
    filler_counts = pattern_counts.select(
        "side", "phrase", "values", (F.col("values") + unfilled_count).alias("fillers")
    )
    return skew_join(edges.drop("mentions"), filler_counts, ["side", "phrase"])


def _count_phrases(texts: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count the corpus occurrences of each one- or two-word ``phrase`` in ``target_phrases``."""
    # Use an outer explode: a plain one makes Catalyst split each text again to check for an empty array.
    words = texts.select(_context_words(F.col("text")).alias("words")).select(
        "words", F.posexplode_outer("words")
    )
    word = F.col("col")
    next_word = F.get("words", F.col("pos") + 1)
    phrases = words.select(
        F.stack(F.lit(2), _phrase_hash(word), _phrase_hash(word, next_word)).alias(
            "phrase"
        )
    )
    occurrences = F.count("*").alias("occurrences")
    if target_phrases.count() <= _MAX_BROADCAST_PHRASES:
        return (
            phrases.join(F.broadcast(target_phrases), "phrase", "left_semi")
            .groupBy("phrase")
            .agg(occurrences)
        )
    return (
        phrases.groupBy("phrase")
        .agg(occurrences)
        .join(target_phrases.distinct(), "phrase")
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in the text with placeholders.

    Spark locates a character by scanning from the start of the string. Splitting the text into blocks
    first keeps the runtime linear regardless of the number of spans.
    """

    def build_masked_text(parts: Column) -> Column:
        blocks = parts["blocks"]
        sorted_spans = parts["opening"]
        ends = parts["ends"]

        def slice_text(start: Column, stop: Column) -> Column:
            block_indices = F.sequence(
                *((offset / _BLOCK_CHARACTERS).cast("int") for offset in (start, stop))
            )
            block_text = F.concat_ws(
                "", F.transform(block_indices, lambda index: F.get(blocks, index))
            )
            return F.substr(block_text, start % _BLOCK_CHARACTERS + 1, stop - start)

        def mask_span(span: Column, i: Column) -> Column:
            # With starts and ends sorted independently, no earlier span covers start i iff end i - 1 <= start i.
            previous_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                previous_end <= span["start"],
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, mask_span),
            slice_text(F.element_at(ends, -1), F.length(text)),
        )

    sorted_spans = F.array_sort(
        spans, lambda span, other: span["start"] - other["start"]
    )
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}"), 0)
    parts = (
        blocks.alias("blocks"),
        sorted_spans.alias("opening"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return let(F.struct(*parts), build_masked_text)
