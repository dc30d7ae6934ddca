"""Language identification: train on a bounded sample of labelled documents, then classify every document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.arrays import iter_python_values
from reelbook.llm.documents import (
    broadcast_with_code,
    deterministic_uniform,
    unnest_document,
    to_utf8_bytes,
    nest_document,
)
from reelbook.llm.language_model import (
    LanguageModel,
    fit,
    has_letter,
    iter_subword_buckets,
    build_word_char_mask,
)
from reelbook.operators.joins import lookup
from reelbook.scratch import stage

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_SUBWORDS = 1_024
MIN_CONFIDENCE = 0.65

# Number of evenly spaced subword spans sampled from a long training document.
_SPANS_PER_DOCUMENT = 8


def train_language_model(
    docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_subwords: int = MAX_TRAINING_SUBWORDS,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`. Rows with no label or no letters are ignored.

    The sample has at most `max_documents` documents, with an equal quota per language, and at most
    `max_subwords` subwords taken from across each text. Their product bounds the data collected to the
    driver, about 32 MB by default. The sample is deduplicated and depends only on the rows and the seed.
    """
    word_char_mask = build_word_char_mask()
    broadcast_mask = docs.sparkSession.sparkContext.broadcast(word_char_mask)

    def sample_subwords(text: bytes) -> np.ndarray:
        buckets = np.concatenate(
            list(
                iter_subword_buckets(
                    text.decode(errors="replace"), broadcast_mask.value
                )
            ),
            dtype=np.int32,
        )
        return np.concatenate(
            [
                span[: max_subwords // _SPANS_PER_DOCUMENT]
                for span in np.array_split(buckets, _SPANS_PER_DOCUMENT)
            ]
        )

    @F.arrow_udf("array<int>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sample_subwords(text) for text in iter_python_values(texts)],
            pa.list_(pa.int32()),
        )

    valid_df = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    labelled_df = valid_df.select(
        F.col("lang").cast("string"), "text", deterministic_uniform(seed).alias("draw")
    )
    language_counts_df = stage(labelled_df.groupBy("lang").count())
    quota_per_language = max_documents / max(language_counts_df.count(), 1)
    sampled_df = lookup(labelled_df, language_counts_df).filter(
        F.col("draw") * F.col("count") < quota_per_language
    )
    examples_df = sampled_df.select(
        "draw", "lang", extract_features_udf(to_utf8_bytes()).alias("subwords")
    ).distinct()
    sample = examples_df.orderBy("draw", "lang").limit(max_documents).toArrow()
    return fit(
        sample["lang"].to_pylist(),
        [row.values.to_numpy() for row in sample["subwords"]],
        word_char_mask,
        seed,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add the predicted language `lang_pred`, its calibrated probability `score`, and a `rejected` flag.

    Prediction uses the full `text` and no other column, and requires no shuffle. A text that is null or has
    no letters is labelled `und` with score 0 and rejected; any other text is rejected if its score is below
    `min_confidence`. A model with no languages labels everything `und`, but does not reject texts with letters.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def classify_text(text: str) -> tuple[str, float, bool]:
        language, score = broadcast_model.value.predict(text)
        return (
            language,
            score,
            not has_letter(text)
            or (bool(broadcast_model.value.languages) and score < min_confidence),
        )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        return pa.array(
            [
                classify_text(text.decode(errors="replace"))
                for text in iter_python_values(texts)
            ],
            result_type,
        )

    predictions_df = nest_document(
        docs, predict_language_udf(to_utf8_bytes()).alias("prediction")
    )
    return unnest_document(
        predictions_df,
        {
            name: F.col("prediction")[name]
            for name in ("lang_pred", "score", "rejected")
        },
    )
