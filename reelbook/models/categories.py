"""Predict a film's category from its description.

The model is naive Bayes with Jelinek-Mercer smoothing: each description is modelled as a mixture of
its category's word distribution and the corpus-wide distribution. Weights are stored as a table keyed
by word and category, so the vocabulary does not need to fit in memory.
"""

from collections.abc import Sequence
from itertools import product, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbook.functions.columns import with_pushdown_barrier
from reelbook.functions.text import display_length
from reelbook.operators.joins import lookup
from reelbook.operators.sizing import estimate_partitions, reusable
from reelbook.plans import chains
from reelbook.scratch import stage
from reelbook.sources.tables import Source, open_tables


class SmoothingParams(NamedTuple):
    # Mixture weight: the fraction of a description's words assumed to come from its category.
    topical_share: float
    # Weight of the log prior. Smoothing weakens the word evidence, so a full prior can favour large categories.
    prior_weight: float


SMOOTHING_GRID = tuple(starmap(SmoothingParams, product((0.5, 0.25, 0.75), (1.0, 0.5))))
# One in N training films is held out as the validation set for the grid search.
VALIDATION_MODULUS = 5
# Token appended once to every film. Its weight is the category prior.
_SENTINEL_TOKEN = ""
# Target size of a scoring block in characters, including a fixed overhead for each film's scores.
_CHARACTERS_PER_BLOCK = 4_000_000
_CHARACTERS_PER_FILM = 100


def film_category_prediction(
    spark: SparkSession, source: Source, new_from: int = 2020
) -> DataFrame:
    """Predict a category for every film that is unlabelled or was released in or after `new_from`.

    The model is trained on the full descriptions of the remaining films, and smoothing is tuned on those
    films only. A film with no words gets the most frequent category. `labelled` indicates whether a
    ground-truth category is available to evaluate the prediction.
    """
    tables = open_tables(spark, source)
    labels = (
        chains.named_category_links(tables)
        .groupBy("film_id")
        .agg(F.collect_set("category_id").alias("labels"))
    )
    films = reusable(
        tables.read("film", "film_id", "description", "release_year").join(
            labels, "film_id", "left"
        )
    )
    is_labelled = F.col("labels").isNotNull()
    is_training = is_labelled & (
        F.col("release_year").isNull() | (F.col("release_year") < new_from)
    )
    train_df = films.filter(is_training)
    predictions = _predict_per_smoothing(
        train_df, films.filter(~is_training), [tune_smoothing(train_df)]
    )
    return predictions.select(
        "film_id",
        is_labelled.alias("labelled"),
        F.get("guesses", 0).alias("category_id"),
    )


def tune_smoothing(train_df: DataFrame) -> SmoothingParams:
    """Return the smoothing parameters with the highest accuracy on a held-out validation split."""
    is_validation = F.pmod(F.hash("film_id"), F.lit(VALIDATION_MODULUS)) == 0
    predictions = _predict_per_smoothing(
        train_df.filter(~is_validation), train_df.filter(is_validation), SMOOTHING_GRID
    )
    is_correct = (
        F.array_contains("labels", F.get("guesses", i))
        for i in range(len(SMOOTHING_GRID))
    )
    correct_counts = list(predictions.agg(*map(F.count_if, is_correct)).first())
    return SMOOTHING_GRID[correct_counts.index(max(correct_counts))]


def _predict_per_smoothing(
    train_df: DataFrame, films: DataFrame, param_grid: Sequence[SmoothingParams]
) -> DataFrame:
    """Return each film's `labels` and, in `guesses`, its predicted category for each parameter set.

    Every word in a film contributes a score term to every category it was seen in. There are too many terms
    to shuffle, so a word's lifts are sent once to each block of films that uses it and aggregated locally.
    """
    num_blocks = estimate_partitions(
        films,
        display_length(F.col("description")) + _CHARACTERS_PER_FILM,
        _CHARACTERS_PER_BLOCK,
    )
    categories = F.collect_list(F.struct("category_id", "uses", "lift")).alias(
        "categories"
    )
    lifts = _compute_word_lifts(train_df).groupBy("word").agg(categories)
    param_indices = range(len(param_grid))
    scores = [F.sum(F.col("count") * F.get("weights", i)) for i in param_indices]
    best_categories = [
        F.max(F.struct(F.get("scores", i), "category_id"))["category_id"]
        for i in param_indices
    ]
    return (
        lookup(_build_inverted_index(films, num_blocks), lifts, how="left")
        .repartitionById(num_blocks, "block")
        .select("block", "word", "films", F.inline_outer("categories"))
        .withColumn(
            "weights",
            with_pushdown_barrier(F.array(*map(_word_log_weight, param_grid))),
        )
        .select("block", "category_id", "weights", F.inline("films"))
        .groupBy("film_id", "block", "category_id")
        .agg(F.array(*scores).alias("scores"))
        .groupBy("film_id", "block")
        .agg(F.array(*best_categories).alias("guesses"))
        .join(films.select("film_id", "labels").distinct(), "film_id", "left")
        .drop("block")
    )


def _build_inverted_index(films: DataFrame, num_blocks: int) -> DataFrame:
    """Map each `block` and `word` to the `films` containing the word, with its term frequency as `count`."""
    return stage(
        films.withColumn(
            "block", F.pmod(F.xxhash64("film_id"), F.lit(num_blocks)).cast("int")
        )
        .repartitionById(num_blocks, "block")
        .select("block", "film_id", _explode_words())
        .groupBy("word", "block", "film_id")
        .count()
        .groupBy("word", "block")
        .agg(F.collect_list(F.struct("film_id", "count")).alias("films"))
    )


def _word_log_weight(smoothing: SmoothingParams) -> Column:
    """Return a word's contribution to the log-likelihood of a category it was seen in."""
    log_weight = F.log1p(
        smoothing.topical_share / (1 - smoothing.topical_share) * F.col("lift")
    )
    return F.when(
        F.col("word") == _SENTINEL_TOKEN, smoothing.prior_weight * F.log("uses")
    ).otherwise(log_weight)


def _compute_word_lifts(train_df: DataFrame) -> DataFrame:
    """Compute each word's count (`uses`) and `lift` (in-category over overall relative frequency) per category."""
    # A multi-label film's counts are split evenly across its categories.
    word_counts = stage(
        train_df.select("labels", _explode_words())
        .withColumn("category_id", F.explode("labels"))
        .groupBy("word", "category_id")
        .agg(F.sum(1 / F.size("labels")).alias("uses"))
    )
    category_totals = reusable(
        word_counts.groupBy("category_id").agg(F.sum("uses").alias("size"))
    )
    category_freq = F.col("uses") / F.col("size")
    corpus_freq = (
        F.sum("uses").over(Window.partitionBy("word"))
        / category_totals.agg(F.sum("size")).scalar()
    )
    lift = (category_freq / corpus_freq).alias("lift")
    return stage(
        lookup(word_counts, category_totals).select("word", "category_id", "uses", lift)
    )


def _explode_words() -> Column:
    text = F.lower(F.coalesce("description", F.lit("")))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.explode(F.array_append(words, _SENTINEL_TOKEN)).alias("word")
