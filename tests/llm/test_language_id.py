import zlib

import numpy as np

from reelbook.llm.language_id import identify_languages, train_language_model
from reelbook.llm.queries import predicted_languages
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    generate_text,
    documents_from_texts,
)


def test_holdout_accuracy_is_high_and_rejection_rate_is_low(spark, sample):
    labels = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = predicted_languages(spark, sample).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert np.mean([row.rejected for row in rows]) <= 0.02


def test_edge_case_rows_unknown_scripts_and_calibration(docs):
    model = train_language_model(docs)
    rows = identify_languages(docs, model).collect()
    assert_columns_preserved(rows)
    predictions = {row.doc_id: (row.lang_pred, row.score, row.rejected) for row in rows}
    assert all(
        predictions[doc_id] == ("und", 0.0, True) for doc_id in (300, 301, 302, 303)
    )
    assert predictions[306][::2] == ("bb", False) and predictions[204][::2] == (
        "aa",
        False,
    )

    assert (
        model.predict(
            "Это предложение написано на языке, которого модель никогда не видела."
        )[1]
        < 0.65
    )
    assert (
        model.predict(
            f"{generate_text(1, 30_000, 'cc')} {generate_text(2, 90_000, 'bb')}"
        )[0]
        == "bb"
    )
    short_text_predictions = [
        (lang, *model.predict(generate_text(seed, 2, lang)))
        for seed in range(9_000, 9_200)
        for lang in SYLLABLES
    ]
    accuracy = np.mean(
        [lang == predicted_lang for lang, predicted_lang, _ in short_text_predictions]
    )
    assert (
        abs(accuracy - np.mean([score for *_, score in short_text_predictions])) < 0.05
    )


def test_unlabelled_corpus_rejects_only_texts_without_letters(spark):
    docs = documents_from_texts(spark, "some words", "123")
    rows = identify_languages(docs, train_language_model(docs)).collect()
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("und", False),
        ("und", True),
    ]
