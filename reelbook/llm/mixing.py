"""Mix sources to target weights using Pareto order sampling.

Sizes are word counts. Each source is first replicated in full as many times as fits within its target.
The remaining words come from a fixed-size sample (Rosén, "On sampling with probability proportional to
size", 1997): documents are ranked by random odds divided by their inclusion odds, and the lowest ranks
are selected. Each source therefore deviates from its target by at most half of one document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbook.llm.documents import (
    deterministic_uniform,
    text_or_empty,
    unnest_document,
    nest_document,
)
from reelbook.operators.joins import lookup
from reelbook.operators.running import with_running_measures, sum_before
from reelbook.scratch import stage

# A mapping by source name (missing sources get 0), or a sequence cycled over sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    size_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    A budget of `volume` times the total word count is allocated to sources by weight. Targets are capped at
    `max_copies` times the source size, and the excess is redistributed by weight to uncapped sources.
    Inclusion probabilities are proportional to size raised to `size_power`: 1 always includes the longest
    documents, so that none of them can distort the total, and 0 samples regardless of length.

    Sampling depends only on the documents and the seed, so it is deterministic across reruns and task
    retries. Duplicate rows are all counted and are sampled together. Documents without words get zero
    copies. A null source is treated as its own source, and empty input returns an empty result. The text
    column is not shuffled as long as the number of sources is small.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
        or volume < 0
    ):
        raise ValueError(
            "There must be weights, and neither they nor the volume may be negative"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("bigint")
    # Wrap the source in a struct to get a null-safe join key that sorts nulls last.
    source_key = F.struct(
        F.isnull("source").alias("last"), F.col("source").cast("string").alias("name")
    )
    nested_docs = nest_document(
        docs,
        source_key.alias("source"),
        word_count.alias("size"),
        deterministic_uniform(seed).alias("draw"),
    )
    doc_stats = stage(nested_docs.drop("document"))
    quotas = _add_source_quotas(
        _compute_source_weights(doc_stats, weights), volume, max_copies
    )
    quotas = stage(
        quotas.join(
            _compute_inclusion_scales(doc_stats, quotas, size_power), "source", "left"
        )
    )
    rank = _pareto_rank(size_power)
    sampling_plan = stage(
        quotas.join(_compute_rank_cutoffs(doc_stats, quotas, rank), "source", "left")
    )
    sampled_copies = F.coalesce(rank <= F.col("last_rank"), F.lit(False)).cast("int")
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + sampled_copies
    ).otherwise(0)
    output_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unnest_document(
        lookup(nested_docs, sampling_plan), output_columns | {"copies": copies}
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    copy_index = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return mixed_docs.filter(F.col("copies") > 0).withColumn("copy", copy_index)


def _compute_source_weights(doc_stats: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's size and weight, and the total word count of all preceding sources."""
    source_sizes = stage(
        doc_stats.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.lit(1).alias("one")
        )
    )
    sources = with_running_measures(
        source_sizes,
        [],
        ["source"],
        {"turn": sum_before("one"), "earlier_words": sum_before("source_size")},
    )
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())),
        )
        fallback_weight = F.when(
            F.col("source.last"), float(weights.get(None, 0))
        ).otherwise(0.0)
        weight = F.coalesce(
            F.try_element_at(weight_map, F.col("source.name")), fallback_weight
        )
    else:
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("turn") % len(weights)).cast("int"),
        )
    return stage(
        sources.select("source", "source_size", "earlier_words", weight.alias("weight"))
    )


def _add_source_quotas(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Add each source's target, the number of full copies that fit in it, and the remaining words to sample."""
    weight = F.col("weight")
    size = F.col("source_size")
    cap = size * max_copies
    words_per_weight, previous_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = F.sum(size) * volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        next_words_per_weight, capped_count = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight), F.count_if(is_capped)
        ).first()
        if next_words_per_weight is None or capped_count == previous_capped_count:
            break
        words_per_weight = max(next_words_per_weight, words_per_weight)
        previous_capped_count = capped_count
    target = F.least(weight * words_per_weight, cap.cast("double"))
    whole_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources.withColumns(
        {
            "target": target,
            "whole_copies": whole_copies,
            "owed": target - whole_copies * size,
        }
    )


def _compute_inclusion_scales(
    doc_stats: DataFrame, quotas: DataFrame, size_power: float
) -> DataFrame:
    """Compute each source's `scale` so that probabilities min(1, scale * size^power) yield `owed` expected words.

    Assuming that all documents above a size threshold are included gives a lower bound on the scale, and the
    correct threshold maximizes it. n words allow at most sqrt(2n) distinct sizes, which bounds the window.
    """
    words_by_size = (
        doc_stats.filter(F.col("size") > 0)
        .groupBy("source", "size")
        .agg(F.sum("size").alias("words"))
    )
    cumulative_window = (
        Window.partitionBy("source")
        .orderBy("size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = words_by_size.select(
        "source",
        F.sum("words").over(cumulative_window).alias("uncertain_words"),
        F.sum(F.col("words") * F.pow("size", size_power))
        .over(cumulative_window)
        .alias("yield_per_scale"),
    )
    words_to_sample = F.col("owed") - (F.col("source_size") - F.col("uncertain_words"))
    lower_bound = words_to_sample / F.col("yield_per_scale")
    return (
        running_totals.join(quotas, "source")
        .groupBy("source")
        .agg(F.max(lower_bound).alias("scale"))
    )


def _pareto_rank(size_power: float) -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, and null if it is 0."""
    draw = F.col("draw")
    inclusion_prob = F.least(
        F.lit(1.0), F.coalesce("scale", F.lit(0.0)) * F.pow("size", size_power)
    )
    return F.try_divide(draw / (1 - draw) * (1 - inclusion_prob), inclusion_prob)


def _compute_rank_cutoffs(
    doc_stats: DataFrame, quotas: DataFrame, rank: Column
) -> DataFrame:
    """Compute each source's rank cutoff, where the cumulative word count is closest to `owed`.

    A single range-partitioned running total covers all sources, so a very large source is spread over many tasks.
    """
    grouped_by_rank = lookup(doc_stats, quotas).groupBy(
        "source", "earlier_words", "owed", rank.alias("rank")
    )
    words_by_rank = stage(
        grouped_by_rank.agg(F.sum("size").alias("words")).withColumn(
            "unranked", F.isnull("rank")
        )
    )
    running_totals = with_running_measures(
        words_by_rank,
        [],
        ["source", "unranked", "rank"],
        {"before": sum_before("words")},
    )
    is_selected = F.col("before") - F.col("earlier_words") + F.col(
        "words"
    ) / 2 <= F.col("owed")
    return (
        running_totals.filter(is_selected)
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
