"""Quality rules whose thresholds adapt to each language and source.

German has longer words than English, and source code more symbols than news, so no fixed cutoff
suits a whole corpus. Each signal is summarised per language and source in a quantile sketch. A
document is rejected if it lies beyond Tukey's fences, several interquartile ranges (IQRs) outside its
group's quartiles. Unlike a percentile cutoff, this rejects nothing from a group without outliers.

Everything runs as DataFrame operations, without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.llm import sketches
from rostersync.llm.expressions import WORD_CHARACTER, array_sum, let, split_words
from rostersync.llm.tables import store
from rostersync.operators.joins import skew_join

_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualitySignal:
    """A quality signal defined as the ratio of two text metrics.

    ``least_spread`` is a lower bound on the IQR, for cases where the quartiles are close together, as
    when most texts contain no symbols. Low values are outliers only for a ``two_sided`` signal.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", least_spread=0.3, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.02),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.1),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", least_spread=0.05),
    QualitySignal("capitals", "n_capitals", "word_chars", least_spread=0.03),
    QualitySignal("non_letters", "n_non_letters", "word_chars", least_spread=0.04),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Regardless of its group, a text fails if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of its words are in repeated n-grams. Otherwise it fails if a signal lies more
    than ``spreads`` IQRs outside the quartiles. A source with fewer than ``min_group`` texts in a language
    falls back to that language's quartiles, and a language with fewer to those of the whole corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    spreads: float = 3.0
    min_group: int = 30
    signals: tuple[QualitySignal, ...] = SIGNALS


def assess_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return ``doc_id``, the metrics, ``base_failed``, ``kept`` and the ``outlying`` signals for each input row.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``. Null, empty or blank text has all-zero metrics,
    fails and is excluded from the sketches; long text is measured in full. A null language or source
    forms its own group. A value exactly on a fence passes. Duplicate rows are each counted and get the
    same result, and ids may be null. Empty input returns no rows. Extra columns are ignored regardless
    of name.
    """
    return _apply_rules(
        docs, F.col("doc_id"), rules or QualityRules()
    ).withColumnRenamed("carried", "doc_id")


def keep_good(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Filter to the rows that pass ``assess_quality``, preserving all columns."""
    return (
        _apply_rules(docs, F.struct("*"), rules or QualityRules())
        .where("kept")
        .select("carried.*")
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words``
    counts the words in 5-grams that occur more than once, including the first occurrence.
    """
    text = F.coalesce(text, F.lit(""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return let(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def _count_repeated_words(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        width = F.lit(_REPEAT_WINDOW)
        return array_sum(
            F.transform(
                starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
            )
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_repeats(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(words) > _REPEAT_WINDOW, let(_window_hashes(words), count_repeats)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each 5-gram to 64 bits by zipping shifted arrays. A ``slice`` per 5-gram would copy all words."""

    def combine_hashes(
        prefixes: Column, prefix_length: int, suffixes: Column
    ) -> Column:
        shifted = F.slice(suffixes, prefix_length + 1, F.size(suffixes))
        return F.zip_with(
            prefixes,
            shifted,
            lambda prefix, suffix: prefix.bitwiseXOR(
                F.shiftleft(suffix, prefix_length)
            ),
        )

    def hash_ngrams(unigrams: Column) -> Column:
        four_grams = let(
            combine_hashes(unigrams, 1, unigrams),
            lambda bigrams: combine_hashes(bigrams, 2, bigrams),
        )
        return F.slice(
            combine_hashes(four_grams, 4, unigrams),
            1,
            F.size(unigrams) - _REPEAT_WINDOW + 1,
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)


def _apply_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    # Use a struct as a null-safe join key: unlike plain columns, structs with null fields compare equal.
    group_key = F.struct(
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
    )
    counts = F.inline(F.array(text_metrics(F.col("text"))))
    metrics = store(
        docs.select(passthrough_col.alias("carried"), group_key.alias("group"), counts)
    )
    # Materialise the quartiles so Spark knows their size and broadcasts them unless there are too many groups.
    joined = skew_join(
        metrics, store(_compute_quartiles(metrics, rules)), "group", "left"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    violations = (
        F.when(_is_outlier(signal, rules), F.lit(signal.name))
        for signal in rules.signals
    )
    outlier_signals = F.array_compact(F.array(*violations).cast("array<string>"))
    return joined.select(
        *metrics.drop("group").columns,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(outlier_signals) == 0)).alias("kept"),
        outlier_signals.alias("outlying"),
    )


def _compute_quartiles(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute a map from signal to ``quartiles`` for each ``group``, using the narrowest scope with enough texts."""
    values = {"n_words": F.col("n_words").cast("double")} | {
        signal.name: signal.value() for signal in rules.signals
    }
    signal_structs = (
        F.struct(F.lit(name).alias("signal"), value.alias("value"))
        for name, value in values.items()
    )
    observations = metrics.where(F.col("n_words") > 0).select(
        "group", F.inline(F.array(*signal_structs))
    )
    lang = F.col("group.lang")
    source = F.col("group.source")
    scoped_sketches = store(
        sketches.build_sketch(observations, ["group", "signal"], "value")
    ).withColumn(
        "scope", F.explode(F.array(F.array(lang, source), F.array(lang), F.array()))
    )
    merged_sketches = sketches.merge(scoped_sketches, ["scope", "signal"])
    quartiles_by_scope = (
        sketches.quantiles(merged_sketches, ["scope", "signal"], [0.25, 0.5, 0.75])
        .where((F.col("count") >= rules.min_group) | (F.size("scope") == 0))
        .groupBy("scope")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "quantiles"))).alias(
                "quartiles"
            )
        )
    )
    candidates = skew_join(
        scoped_sketches.select("group", "scope").distinct(), quartiles_by_scope, "scope"
    )
    return candidates.groupBy("group").agg(
        F.max_by("quartiles", F.size("scope")).alias("quartiles")
    )


def _is_outlier(signal: QualitySignal, rules: QualityRules) -> Column:
    quartiles = F.col("quartiles")
    q1 = quartiles[signal.name][0]
    q3 = quartiles[signal.name][2]
    # Ratios over few words have higher variance, so widen the margin for texts below the median length.
    length_factor = F.sqrt(
        F.greatest(F.try_divide(quartiles["n_words"][1], "n_words"), F.lit(1.0))
    )
    margin = (
        rules.spreads * F.greatest(q3 - q1, F.lit(signal.least_spread)) * length_factor
    )
    too_high = signal.value() > q3 + margin
    return too_high | (signal.value() < q1 - margin) if signal.two_sided else too_high
