"""Rank people by access anomaly score using an explainable frequency model.

A person's cohort (the ``situation`` column) is the status of their contracts, badges and accounts. Every other
feature is bucketed and scored within that cohort: recent logons are normal with an active contract and anomalous
without one. The score is the sum of the surprisal, in bits, of the cohort and of each feature. Fitting is a
single count over a few thousand possible (feature, cohort, bucket) cells, regardless of the number of people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.states import DISABLED
from musterbook.operators.ordered import number_rows
from musterbook.plans.report.people import everyone, with_status
from musterbook.plans.report.standardize import Sources, standardize_directory
from musterbook.storage import stage

_COHORT = "situation"


def score_access_anomalies(sources: Sources, updates: DataFrame) -> DataFrame:
    """Rank everyone in the sources or change feed by descending anomaly score, with the top contributing feature.

    ``overall_status`` is null for people without a contract, who are excluded from the report.
    """
    features = {
        _COHORT: F.col(_COHORT),
        **{
            name: _log2_bucket(value)
            for name, value in _numeric_features(sources).items()
        },
    }
    profiles = stage(
        _build_profiles(sources, updates)
        .withColumns(features)
        .select("emplid", "overall_status", *features)
    )
    cells = profiles.select("*", F.inline(F.array(*map(_feature_cell, features))))

    model = stage(_surprisal_by_cell(cells))
    reasons = model.select(
        "rarity", F.concat_ws(": ", "trait", "band").alias("main_reason")
    )
    scored = (
        cells.join(model, ["trait", "peer_group", "band"])
        .groupBy("emplid", "overall_status", _COHORT)
        .agg(
            (F.sum("micro_bits") / 1e6).alias("anomaly_score"),
            F.max("rarity").alias("rarity"),
        )
        .join(reasons, "rarity")
    )
    ranked = number_rows(
        scored, [], [F.desc("anomaly_score"), F.asc("emplid")], "anomaly_rank"
    )
    return ranked.select(
        "emplid",
        "anomaly_rank",
        "anomaly_score",
        "main_reason",
        _COHORT,
        "overall_status",
    )


def _surprisal_by_cell(cells: DataFrame) -> DataFrame:
    """Compute each cell's surprisal. Cohorts, features and buckets are fixed sets, so Spark can broadcast the result.

    Surprisal is stored as integer microbits so that scores do not depend on summation order.
    """
    peer_count = F.sum("count").over(Window.partitionBy("trait", "peer_group"))
    return (
        cells.groupBy("trait", "peer_group", "band")
        .count()
        .withColumn(
            "micro_bits",
            F.round(F.log2(peer_count / F.col("count")) * 1e6).cast("long"),
        )
        .withColumn(
            "rarity",
            F.row_number().over(
                Window.orderBy("micro_bits", "trait", "peer_group", "band")
            ),
        )
    )


def _build_profiles(sources: Sources, updates: DataFrame) -> DataFrame:
    """Join per-person aggregates with change feed activity counts and add the cohort label."""
    changes = standardize_directory(updates, keep=["update_id", "is_deleted"]).filter(
        F.col("emplid").isNotNull()
    )
    last_logon = F.col("ad_last_logon")
    is_logon = last_logon == F.col("ad_last_modified")
    event_conditions = {
        "logons": is_logon,
        "logons_while_disabled": is_logon & (F.col("ad_account_status") == DISABLED),
        "other_changes": ~is_logon | last_logon.isNull(),
        "deletions": F.col("is_deleted"),
    }
    event_flags = (
        condition.alias(name) for name, condition in event_conditions.items()
    )
    deduplicated = changes.select("emplid", "update_id", *event_flags).distinct()
    activity = deduplicated.groupBy("emplid").agg(
        *(F.count_if(name).alias(name) for name in event_conditions)
    )

    area_count = F.size(F.collect_set("mission_area")).alias("mission_areas")
    people = with_status(
        everyone(sources, [area_count]).join(activity, "emplid", "full").fillna(0)
    )
    return people.withColumns(
        {
            "overall_status": F.when(F.col("contracts") > 0, F.col("overall_status")),
            _COHORT: F.concat_ws(
                ", ", *map(_source_status, ("contract", "badge", "account"))
            ),
        }
    )


def _source_status(source: str) -> Column:
    return (
        F.when(F.col(f"active_{source}s") > 0, f"active {source}")
        .when(F.col(f"{source}s") > 0, f"inactive {source}")
        .otherwise(f"no {source}")
    )


def _numeric_features(sources: Sources) -> dict[str, Column]:
    count_cols = (
        "contracts",
        "active_contracts",
        "badges",
        "mission_areas",
        "accounts",
        "logons",
        "logons_while_disabled",
        "other_changes",
        "deletions",
    )
    last_logon = F.col("last_logon").cast("date")
    return {
        **{name: F.col(name) for name in count_cols},
        "months_idle": F.datediff(F.lit(sources.as_of), last_logon) / 30,
        "months_used_past_expiry": F.datediff(last_logon, "last_expire_date") / 30,
    }


def _log2_bucket(value: Column) -> Column:
    """Bucket a value into power-of-two ranges: ``0``, ``1``, ``2-3``, ``4-7`` and so on."""
    lower_bound = F.pow(2, F.length(F.bin(value.cast("long"))) - 1).cast("long")
    return (
        F.when(value.isNull(), "unknown")
        .when(value < 1, "0")
        .when(value < 2, "1")
        .otherwise(F.concat_ws("-", lower_bound, 2 * lower_bound - 1))
    )


def _feature_cell(trait: str) -> Column:
    """Build a struct of the feature name, the peer group it is scored against, and the person's bucket."""
    peer_group = F.lit("everyone") if trait == _COHORT else F.col(_COHORT)
    return F.struct(
        F.lit(trait).alias("trait"),
        peer_group.alias("peer_group"),
        F.col(trait).alias("band"),
    )
