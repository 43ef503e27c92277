"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each document first gets one copy per full pass over its source that fits in the source's target.
The remaining word budget sets its probability of one extra copy, which increases with its sampling
weight (``worth``). Documents are then ranked by random odds divided by inclusion odds, and a sample
of predetermined size is selected.

Fixing the document count does not fix the word count. Sampling is therefore stratified by document
length, and each stratum's rounding error is carried over to the next shorter stratum.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostersync.llm.expressions import split_words
from rostersync.llm.tables import deduplicate_by_id, store
from rostersync.operators.joins import skew_join
from rostersync.operators.numbering import add_row_number, add_row_number_by_key

# Maps a source's name and position (1-based, in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

# Probabilities are stored as integer millionths so that sums are exact and order-independent.
_PROBABILITY_SCALE = 1_000_000
_STRATA_PER_DOUBLING = 4
_LEVELS_PER_DOUBLING = 256


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name, falling back to ``default``."""

    def get_weight(source: Column, position: Column) -> Column:
        return F.coalesce(
            *(F.when(source == name, weight) for name, weight in weights.items()),
            F.lit(float(default)),
        )

    return get_weight


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a weight function that cycles through ``weights`` in source order."""
    return lambda source, position: F.lit([float(weight) for weight in weights])[
        ((position - 1) % len(weights)).cast("int")
    ]


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    max_copies: int = 3,
    worth: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that source word counts are proportional to the source weights.

    The total budget is ``share`` times the corpus word count. Each source is capped at ``max_copies``
    times its own word count, and the excess is redistributed to the others by weight. ``worth`` is the
    per-document sampling weight: a positive expression over ``docs``, such as a quality score. It
    defaults to the log of the text length, which favours full texts over fragments. Returns ``doc_id``,
    ``size`` (in words), ``source_size``, the source's ``target``, ``taken`` (sampled words), ``copies``,
    and the ``inclusion`` probability of the extra copy. The result is deterministic for the same rows
    and ``seed``.

    Null, empty or blank texts have size 0 and are never sampled. Long texts are not truncated. A null
    source is treated as its own source. Documents with a null or non-positive ``worth`` get no extra
    copy. Rank ties are broken by the smaller id. Rows with a null id are dropped, and duplicate ids keep
    the longest row. Empty input produces an empty result. Extra columns are ignored regardless of
    their names.
    """
    doc_sizes = docs.select(
        "doc_id",
        F.size(split_words(F.col("text"))).cast("long").alias("size"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(F.col("source").cast("string").alias("name")).alias("source"),
        _quantise(F.log1p(F.length("text")) if worth is None else worth).alias("worth"),
    )
    deduped = deduplicate_by_id(store(doc_sizes))
    targets = store(_compute_source_targets(deduped, weight_fn, share, max_copies))
    with_rates = skew_join(
        deduped,
        store(
            targets.join(_compute_sampling_rates(deduped, targets), "source", "left")
        ),
        "source",
    )
    probability = F.least(
        F.zeroifnull(F.when(F.col("size") > 0, F.col("rate") * F.col("worth"))),
        F.lit(1.0),
    )
    stratum = F.floor(F.log2(F.col("size") + 1) * _STRATA_PER_DOUBLING)
    stratified = with_rates.withColumns(
        {
            "chance": F.round(probability * _PROBABILITY_SCALE).cast("long"),
            "stratum": stratum,
        }
    )
    ranked = add_row_number_by_key(
        stratified,
        ["place", "stratum"],
        [_pareto_rank(seed).asc_nulls_last(), "doc_id"],
        "rank",
    )
    with_sample_sizes = skew_join(
        ranked, _compute_sample_sizes(ranked), ["place", "stratum"], "left"
    )
    is_sampled = F.col("rank") <= F.zeroifnull("sample")
    copies = F.when(
        F.col("size") > 0, F.col("whole") + is_sampled.cast("int")
    ).otherwise(0)
    return with_sample_sizes.select(
        *("doc_id", "size", "source_size", "target"),
        (copies * F.col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        (F.col("chance") / _PROBABILITY_SCALE).alias("inclusion"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document by its copy count in a ``plan_mix`` result, preserving its id and all columns."""
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    sampled = rows.join(
        plan.where(F.col("copies") > 0).select("doc_id", "copies"), "doc_id"
    )
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies"))))


def _quantise(worth: Column) -> Column:
    """Quantise ``worth`` to within 0.2% to bound the number of distinct values per source."""
    finite_worth = F.when(worth < float("inf"), worth)
    return F.pow(
        F.lit(2.0),
        F.rint(F.log2(finite_worth) * _LEVELS_PER_DOUBLING) / _LEVELS_PER_DOUBLING,
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight_fn: WeightFunction, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's position (``place``), ``source_size``, ``target`` and number of full passes (``whole``)."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = add_row_number(totals, [F.col("source.name").asc_nulls_last()], "place")
    weight = weight_fn(F.col("source.name"), F.col("place"))
    max_words = F.col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = weight * scale >= max_words
        remaining_budget = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = F.least(weight * scale, max_words.cast("double"))
    return sources.withColumns(
        {
            "target": target,
            "whole": F.zeroifnull(F.floor(F.try_divide(target, "source_size"))),
        }
    )


def _compute_sampling_rates(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the per-source ``rate`` at which probabilities ``min(1, rate * worth)`` fill the remaining word budget.

    Each candidate rate assumes that documents above a ``worth`` cutoff have probability 1. An incorrect
    cutoff underestimates the rate, so the maximum candidate is the solution.
    """
    eligible = doc_sizes.where((F.col("size") > 0) & F.col("worth").isNotNull())
    worth_levels = (
        eligible.groupBy("source", "worth")
        .agg(F.sum("size").alias("words"))
        .join(targets, "source")
    )
    source_window = Window.partitionBy("source")
    guaranteed_words = F.sum("words").over(
        source_window.orderBy(F.desc("worth"))
    ) - F.col("words")
    weighted_words = F.sum(F.col("words") * F.col("worth")).over(
        source_window.orderBy("worth")
    )
    remaining_words = F.col("target") - F.col("whole") * F.col("source_size")
    candidates = worth_levels.select(
        "source", ((remaining_words - guaranteed_words) / weighted_words).alias("rate")
    )
    return candidates.groupBy("source").agg(F.max("rate").alias("rate"))


def _pareto_rank(seed: int) -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, null if it is 0."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return (
        uniform
        / (1 - uniform)
        * F.try_divide(_PROBABILITY_SCALE - F.col("chance"), "chance")
    )


def _compute_sample_sizes(stratified: DataFrame) -> DataFrame:
    """Compute the ``sample`` size per ``place`` and ``stratum`` as the sum of probabilities, corrected for rounding."""
    scaled_probability = F.col("chance")
    strata = (
        stratified.where(scaled_probability > 0)
        .groupBy("place", "stratum")
        .agg(
            (F.sum(scaled_probability) / _PROBABILITY_SCALE).alias("expected"),
            (
                F.sum(scaled_probability.cast("decimal(7, 0)") * F.col("size")).cast(
                    "double"
                )
                / F.sum(scaled_probability)
            ).alias("length"),
            F.count_if(scaled_probability == _PROBABILITY_SCALE).alias("least"),
            F.count("*").alias("most"),
        )
    )

    def allocate_sample(acc: Column, stratum: Column) -> Column:
        target_size = stratum["expected"] + acc["owed"] / stratum["length"]
        sample_size = F.greatest(
            F.least(F.round(target_size).cast("long"), stratum["most"]),
            stratum["least"],
        )
        samples = F.array_append(
            acc["samples"],
            F.struct(stratum["stratum"].alias("stratum"), sample_size.alias("sample")),
        )
        return F.struct(
            ((target_size - sample_size) * stratum["length"]).alias("owed"),
            samples.alias("samples"),
        )

    # Texts have fewer than 2**31 words, so a source has at most 124 strata.
    longest_first = F.sort_array(
        F.collect_list(F.struct("stratum", "expected", "length", "least", "most")),
        asc=False,
    )
    empty_samples = F.array().cast("array<struct<stratum long, sample long>>")
    initial_acc = F.struct(F.lit(0.0).alias("owed"), empty_samples.alias("samples"))
    plans = strata.groupBy("place").agg(
        F.aggregate(longest_first, initial_acc, allocate_sample).alias("plan")
    )
    return plans.select("place", F.inline("plan.samples"))
