"""Exact data profiles of the raw sources as stored."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.states import account_state, badge_state, contract_code_state
from musterbook.functions.text import column
from musterbook.operators.cleanse import text_columns, union_sources


def status_code_audit(
    roster: DataFrame, badge_tables: Iterable[DataFrame], directory: DataFrame
) -> DataFrame:
    """Return each raw status code with its row count and the state it maps to before and after trimming."""

    def audit_source(
        source: str,
        df: DataFrame,
        code_column: str,
        to_state: Callable[[Column], Column],
    ) -> DataFrame:
        code_counts = df.groupBy(F.col(code_column).alias("raw_code")).agg(
            F.count("*").alias("row_count")
        )
        return code_counts.select(
            F.lit(source).alias("source"),
            "*",
            to_state(F.col("raw_code")).alias("raw_state"),
            to_state(F.trim("raw_code")).alias("trimmed_state"),
        )

    return union_sources(
        [
            audit_source("contracts", roster, "contract_status", contract_code_state),
            audit_source(
                "badges",
                union_sources(badge_tables),
                "current_issuance_status",
                badge_state,
            ),
            audit_source("directory", directory, "accountdisabled", account_state),
        ]
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank, padded and distinct counts and the max length of every string column in one scan per table.

    Values are pre-aggregated map-side, so each distinct value is evaluated only once.
    """
    labels, value_dfs = [], []
    for table, df in tables.items():
        names = text_columns(df)
        values = F.array(*map(column, names)).cast("array<string>")
        unpivoted = df.select(F.posexplode(values).alias("place", "value"))
        value_dfs.append(
            unpivoted.select(
                (F.col("place") + len(labels)).alias("place"),
                "value",
                F.lit(1).alias("rows"),
            )
        )
        labels += [
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"))
            for name in names
        ]

    # Add a zero-count placeholder row per column so that the columns of an empty table appear in the result.
    column_indices = value_dfs[0].sparkSession.range(0, len(labels), numPartitions=1)
    value_dfs.append(
        column_indices.select(
            F.col("id").cast("int").alias("place"), F.lit(0).alias("rows")
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    value, trimmed = F.col("value"), F.trim("value")
    metrics = {
        "row_count": F.sum("rows"),
        "null_count": count_rows_where(value.isNull()),
        "blank_count": count_rows_where(trimmed == ""),
        "padded_count": count_rows_where((trimmed != "") & (trimmed != value)),
        "distinct_count": F.count(value),
        "max_length": F.max(F.length(value)),
    }
    return (
        union_sources(value_dfs)
        .groupBy("place", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("place")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("label", F.get(F.array(*labels), "place"))
        .select("label.*", *metrics)
    )
