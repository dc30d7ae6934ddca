"""Fixtures for the edge-case corpus (as a source directory and a DataFrame) and an empty corpus."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from reelbook.session import session_settings
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents,
    with_conflicting_columns,
)


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" not in request.fixturenames:
        yield
        return
    with session_settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_documents(spark, make_edge_case_rows()).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    make_documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(
        f"{corpus_dir}/pages.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def docs(spark, corpus):
    return with_conflicting_columns(spark.read.parquet(f"{corpus}/documents.parquet"))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
