"""Document table conventions and helpers shared by all corpus operators.

A table has an integer `doc_id`, a string `text` and any other columns. Null text is treated as empty.
Documents are ordered by `doc_id`, nulls last. Rows with the same id and text are one document, and
each of them gets that document's result. Rows with the same id but different texts are different
documents, ordered by a hash of their text. A result column replaces the input column of the same name;
all other columns pass through unchanged, regardless of their names.
"""

import pickle
from collections.abc import Mapping

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.scratch import stage
from reelbook.session import session_settings

# Two non-null bigint columns that identify and order documents.
DOCUMENT_KEY = ["id", "version"]
DOCUMENT_KEY_SCHEMA = "id bigint, version bigint"

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return text_or_empty(column).cast("binary")


def to_valid_utf8_bytes(text: Column) -> Column:
    """Cast text to binary, replacing invalid UTF-8 with U+FFFD as tokenizers require."""
    return F.make_valid_utf8(text).cast("binary")


def key_columns() -> list[Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64(doc_id, text_or_empty()).alias("version"),
    ]


def deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in the open interval (0, 1) that depends only on the document and the seed."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"), text_or_empty()), 12
    )
    return (bits + 0.5) / 2**52


def nest_document(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all input columns in a `document` struct to avoid name collisions with `extra_columns`."""
    return docs.select(F.struct("*").alias("document"), *extra_columns)


def unnest_document(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Reverse `nest_document`. Each result replaces the column of the same name, or is appended if there is none."""
    results = {name: column.alias(name) for name, column in (results or {}).items()}
    names = df.schema["document"].dataType.names
    columns = [
        results.pop(name.lower(), F.col("document")[name].alias(name)) for name in names
    ]
    return df.select(*columns, *results.values())


def stage_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Stage the result of one phase and delete its shuffle files to free disk space before the next begins."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its class definition, which executors may be unable to import."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
