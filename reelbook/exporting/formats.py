"""Write results as Parquet or CSV and read them back losslessly."""

import json
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelbook.files import Location

FORMATS = ("parquet", "csv")

# RFC 4180 quoting, no whitespace trimming and microsecond timestamps. An empty field is null and a
# quoted empty field is the empty string.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# CSV has no type information, so each folder stores its schema in this sidecar file, which other tools skip.
_METADATA_FILE = "_result.json"


def write_result(df: DataFrame, folder: Location, file_format: str) -> int:
    """Write a DataFrame to a new folder, preserving row order across files, and return the row count.

    An empty DataFrame still produces a file with its column names.
    """
    validate_format(file_format)
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write
    null_value = ""
    if file_format == "parquet":
        writer.parquet(str(folder))
    else:
        # In a single-column result, a null would produce a blank line, which CSV readers skip.
        null_value = _generate_null_sentinel() if len(df.columns) == 1 else ""
        writer.options(**CSV_OPTIONS).csv(str(folder), nullValue=null_value)
    metadata = {
        "format": file_format,
        "schema": df.schema.jsonValue(),
        "null_text": null_value,
    }
    (folder / _METADATA_FILE).create_text(json.dumps(metadata))
    return observation.get["rows"]


def read_result(spark: SparkSession, folder: Location) -> DataFrame:
    """Read a result written by `write_result`, using its stored schema."""
    if not (folder / _METADATA_FILE).exists():
        raise FileNotFoundError(f"Nothing is exported at {folder}")
    metadata = json.loads((folder / _METADATA_FILE).read_text())
    reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
    if metadata["format"] == "parquet":
        return reader.parquet(str(folder))
    # Spark reads every field that equals `nullValue` as null, quoted or not. With a sentinel that
    # cannot occur in the data, only unquoted empty fields become null.
    null_value = metadata["null_text"] or _generate_null_sentinel()
    return reader.options(**CSV_OPTIONS).csv(
        str(folder), multiLine=True, mode="FAILFAST", nullValue=null_value
    )


def validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"The format must be one of {FORMATS}, not {file_format!r}")


def validate_label(label: str) -> None:
    """Raise `ValueError` unless the label is a single, non-hidden folder name without special characters."""
    if not re.fullmatch(r"[^\W_]([\w .-]*[\w-])?", label):
        raise ValueError(f"The label {label!r} is not one plain folder name")


def _generate_null_sentinel() -> str:
    return f"null-{uuid.uuid4().hex}"
