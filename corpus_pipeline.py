"""From raw documents to a layout of training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output and the source table directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm.documents import (
    stage_and_release_shuffles,
    unnest_document,
    nest_document,
)
from reelbook.llm.language_id import identify_languages, train_language_model
from reelbook.llm.line_dedup import drop_common_lines
from reelbook.llm.mixing import mix_sources, explode_copies
from reelbook.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_to_sequences,
)
from reelbook.llm.queries import (
    MIX_MAX_COPIES,
    MIX_VOLUME,
    MIX_WEIGHTS,
    PACKED_END_ID,
    build_sequence_layout,
)
from reelbook.llm.simhash import drop_near_duplicates
from reelbook.session import build_session
from reelbook.sources.tables import open_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no language in the labelled training data."""
    predictions = identify_languages(
        nest_document(docs, "text"), train_language_model(docs)
    )
    return unnest_document(predictions.filter(~F.col("rejected")))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars` for modified documents. No rows are dropped."""
    cleaned = drop_common_lines(nest_document(docs, "doc_id", "text"))
    updates = {"text": F.col("text")}
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated_length = F.when(
            F.col("n_dropped") > 0, F.length("text").cast(n_chars_type)
        )
        updates["n_chars"] = updated_length.otherwise(F.col("document.n_chars"))
    return unnest_document(cleaned, updates)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row zero, one or two times. Copies keep the original ID."""
    mixed = mix_sources(
        nest_document(docs, "doc_id", "text", "source"),
        MIX_WEIGHTS,
        MIX_VOLUME,
        MIX_MAX_COPIES,
    )
    return unnest_document(explode_copies(mixed))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents, including copies, into sequences. Return one row per chunk."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, materializing each stage's output as Parquet."""
    return _run_stages(spark, STAGES, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like `run`, but return one row of token IDs per sequence, ready for training."""
    mixed_docs = _run_stages(spark, STAGES[:-1], sf_dir)
    return assemble_sequences(
        assign_to_sequences(tokenize_and_split(mixed_docs, PACKED_END_ID))
    )


def _run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    docs = open_tables(spark, sf_dir).read("documents")
    for _, transform in stages:
        docs = stage_and_release_shuffles(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write the sequences' token ids, not their layout",
    )
    arguments = parser.parse_args()
    job = training_sequences if arguments.sequences else run
    job(build_session("corpus-pipeline"), arguments.source).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
