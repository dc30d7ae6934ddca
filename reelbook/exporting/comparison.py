"""Diff the results of two report runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbook.exporting.results import export_result, read_export
from reelbook.functions.times import TimestampLike, is_before
from reelbook.operators.averages import filter_above_mean
from reelbook.operators.sizing import reusable
from reelbook.plans import chains
from reelbook.scratch import resolve_output_folder
from reelbook.sources.tables import Source, open_tables


def compare_results(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the 'added', 'removed' and 'changed' keys, with non-key columns as `old_<name>` and `new_<name>`.

    Both DataFrames must have the same columns and unique, non-null keys.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    before, after = F.col("_old"), F.col("_new")
    joined_df = old_df.select(*keys, F.struct(*value_cols).alias("_old")).join(
        new_df.select(*keys, F.struct(*value_cols).alias("_new")), list(keys), "full"
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *keys,
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        *(before[name].alias(f"old_{name}") for name in value_cols),
        *(after[name].alias(f"new_{name}") for name in value_cols),
    )


def spender_changes(
    spark: SparkSession,
    source: Source,
    since: TimestampLike = "2024-07-01",
    output: str | None = None,
) -> DataFrame:
    """Return the above-average spenders who were added, were removed or changed total between two runs.

    The old run uses payments recorded before `since`, and the new run uses all payments. Both are
    exported, as 'old' and 'new', and the exported files are compared.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output, "spender-runs")
    old_tables = tables.replacing(
        payment=tables.read("payment").filter(is_before("recorded_at", since))
    )
    for label, snapshot in (("old", old_tables), ("new", tables)):
        export_result(
            filter_above_mean(reusable(chains.customer_totals(snapshot)), "total"),
            output,
            label,
        )
    return compare_results(
        read_export(spark, output, "old"),
        read_export(spark, output, "new"),
        ["customer_id"],
    )
