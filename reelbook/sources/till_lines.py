"""Parse and validate lines from the daily till payment files."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbook.functions.columns import with_pushdown_barrier
from reelbook.sources.schemas import COLUMN_TYPES

# Field order within a line. Values are comma-separated, with no quoting or padding.
FIELDS = (
    "payment_id",
    "customer_id",
    "staff_id",
    "rental_id",
    "amount",
    "payment_date",
)
STATUS_OK = "ok"

# Accepted formats for IDs, amounts and timestamps.
_ID_PATTERN = "[0-9]{1,18}"
_AMOUNT_PATTERN = r"-?[0-9]{1,10}\.[0-9]{2}"
_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def parse_till_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `raw_line`, adding a `status` and six typed columns that are null unless the status is 'ok'.

    Empty fields become null; only `payment_id` is required. The status is the first match among
    'bad_shape', 'header', 'bad_id', 'bad_amount', 'bad_date' and 'ok'.
    """
    parts = F.col("_parts")
    raw_cols = {name: F.get(parts, index) for index, name in enumerate(FIELDS)}
    typed_cols = {
        name: raw_cols[name].try_cast(COLUMN_TYPES["payment"][name]) for name in FIELDS
    }

    def is_valid(name: str, pattern: str) -> Column:
        # The cast catches invalid values that pass the regex, such as February 30.
        return (raw_cols[name] == "") | (
            raw_cols[name].rlike(rf"\A{pattern}\z") & typed_cols[name].isNotNull()
        )

    ids_valid = reduce(
        and_, (is_valid(name, _ID_PATTERN) for name in FIELDS if name.endswith("_id"))
    )
    status = (
        F.when(parts.isNull() | (F.size(parts) != len(FIELDS)), "bad_shape")
        .when(raw_cols["payment_id"] == "payment_id", "header")
        .when((raw_cols["payment_id"] == "") | ~ids_valid, "bad_id")
        .when(~is_valid("amount", _AMOUNT_PATTERN), "bad_amount")
        .when(~is_valid("payment_date", _TIMESTAMP_PATTERN), "bad_date")
        .otherwise(STATUS_OK)
    )
    return (
        lines_df.withColumn("_parts", with_pushdown_barrier(F.split("raw_line", ",")))
        .withColumn("status", with_pushdown_barrier(status))
        .withColumns(
            {
                name: F.when(F.col("status") == STATUS_OK, typed_cols[name])
                for name in FIELDS
            }
        )
        .drop("_parts")
    )
