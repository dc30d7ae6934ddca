"""Jobs that run the corpus operators on full tables with production settings.

Each job reads `documents` or `pages` from a source and returns results for every row. Large outputs are
replaced with a digest so that runs can be audited and compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.llm.documents import to_utf8_bytes
from reelbook.llm.exact_dedup import ExactDedupStream
from reelbook.llm.html_text import extract_main_text
from reelbook.llm.language_id import identify_languages, train_language_model
from reelbook.llm.line_dedup import drop_common_lines
from reelbook.llm.mixing import mix_sources
from reelbook.llm.packing import tokenize_and_split, assign_to_sequences
from reelbook.llm.simhash import find_near_duplicate_groups
from reelbook.llm.substring_dedup import remove_repeated_passages
from reelbook.llm.token_files import write_token_files
from reelbook.scratch import create_scratch_folder
from reelbook.sources.tables import Source, open_tables

# Source mixing: weights cycled over the sources, the budget as a multiple of the total word count, and the copy limit.
MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_MAX_COPIES = 2

# End-of-document token ids for token files and packed sequences.
STORED_END_ID = 2
PACKED_END_ID = 0


def exact_duplicates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the retained copy and size of each document's exact-duplicate group. `output` stores the stream state."""
    stream = ExactDedupStream(
        spark,
        f"{folder}/documents.parquet",
        str(output or create_scratch_folder(spark, "exact-dedup")),
    )
    stream.start().awaitTermination()
    return (
        stream.groups()
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it contributes to the mix."""
    mixed_docs = mix_sources(
        _read_documents(spark, source, "source"),
        MIX_WEIGHTS,
        MIX_VOLUME,
        MIX_MAX_COPIES,
    )
    return mixed_docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(
        open_tables(spark, source).read("pages", "page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def stored_token_ids(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write token ids to `output`, then read back each document's offset, token count and checksum."""
    path = str(output or create_scratch_folder(spark, "token-files"))
    stored_tokens = write_token_files(
        _read_documents(spark, source), path, STORED_END_ID
    ).read()
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's line count, the number of common lines dropped, and a digest of the remaining text."""
    cleaned_docs = drop_common_lines(_read_documents(spark, source))
    return cleaned_docs.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(to_utf8_bytes(), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, source))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` quarter of the documents."""
    docs = _read_documents(spark, source, "lang").withColumn("held_out", _is_held_out())
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_sequences(spark: SparkSession, source: Source) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_sequence_layout(_read_documents(spark, source))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_and_split(docs, PACKED_END_ID)
    return assign_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def deduplicated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of duplicate bytes and spans removed from each document, and a digest of the remaining text."""
    num_bytes = F.length(to_utf8_bytes()).cast("bigint")
    return remove_repeated_passages(_read_documents(spark, source)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _read_documents(
    spark: SparkSession, source: Source, *extra_columns: str
) -> DataFrame:
    return open_tables(spark, source).read(
        "documents", "doc_id", "text", *extra_columns
    )


def _is_held_out() -> Column:
    """Check whether `doc_id` hashes to the held-out fold, one of four. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
