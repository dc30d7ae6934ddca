import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelbook.llm import queries
from reelbook.scratch import stage
from tests.llm.corpus import BOILERPLATE, assert_columns_preserved
from tests.support import to_multiset

PIECES = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
COLUMNS = {
    queries.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.stored_token_ids: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.predicted_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,rejected:boolean",
    queries.deduplicated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    corpus_pipeline.run: PIECES,
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, job):
    result = job(spark, empty_corpus)
    assert result.schema.simpleString() == f"struct<{COLUMNS[job]}>"
    assert result.collect() == []


def test_each_stage_is_applied_and_preserves_other_columns(spark, docs, corpus):
    docs = docs.withColumns(
        {name: F.lit(name) for name in ("score", "n_lines", "size", "copies", "copy")}
    )
    results, df = [], docs
    for _, transform in corpus_pipeline.STAGES:
        assert df.dtypes == docs.dtypes
        df = stage(transform(spark, df, corpus))
        results.append(df.collect())
    language_filtered, cleaned, deduplicated, mixed, pieces = results
    assert_columns_preserved(mixed)

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(language_filtered).keys().isdisjoint(
        {300, 301, 302, 303}
    ) and count_ids(language_filtered).keys() >= {*range(60), 306}
    assert count_ids(cleaned) == count_ids(language_filtered)
    assert [row.doc_id for row in cleaned if BOILERPLATE in row.text] == [111]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert [
        count_ids(deduplicated)[doc_id] for doc_id in (201, 202, 203, 204, 400, 500)
    ] == [1, 0, 0, 0, 2, 1]
    assert count_ids(mixed).total() > len(deduplicated) and count_ids(
        mixed
    ) <= count_ids(deduplicated * 2)
    assert count_ids(row for row in pieces if row.piece == 0) == count_ids(mixed)


def test_training_sequences_match_packing_layout(spark, corpus):
    actual_pieces = []
    for sequence in corpus_pipeline.training_sequences(spark, corpus).collect():
        num_tokens = len(sequence.ids) // 4
        assert num_tokens <= 2048
        for doc_id, (start, stop) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, num_tokens])
        ):
            actual_pieces.append(
                (doc_id, stop - start, zlib.crc32(sequence.ids[4 * start : 4 * stop]))
            )
    assert actual_pieces and to_multiset(actual_pieces) == to_multiset(
        corpus_pipeline.run(spark, corpus).select("doc_id", "length", "ids_crc32")
    )


@pytest.mark.parametrize(
    "job", [queries.source_mix, queries.stored_token_ids, queries.packed_sequences]
)
def test_results_are_deterministic_after_shuffle_file_loss(spark, corpus, request, job):
    baseline = to_multiset(job(spark, corpus))
    request.getfixturevalue("losing_shuffle_files")
    assert to_multiset(job(spark, corpus)) == baseline
