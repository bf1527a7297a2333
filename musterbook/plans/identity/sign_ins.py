"""Link badges and accounts by sign-in name, ignoring case and leading or trailing spaces.

Every job first aggregates to one row per sign-in name and emplid, so duplicates add no downstream
cost. Holders of a widely shared name are never joined pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import folded
from musterbook.operators.components import connected_components
from musterbook.operators.skew import add_key_count, lookup_join, semi_join
from musterbook.storage import stage


def count_sign_in_usage(badges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count ``badge_rows`` and ``account_rows`` per ``sign_in`` and ``emplid``. Either key may be null."""
    badge_sign_ins = badges.select(
        "emplid", folded("upn").alias("sign_in"), F.lit(True).alias("is_badge")
    )
    account_sign_ins = accounts.select(
        "emplid", folded("userprincipalname"), F.lit(False)
    )
    is_badge = F.col("is_badge")
    return (
        badge_sign_ins.union(account_sign_ins)
        .groupBy("sign_in", "emplid")
        .agg(
            F.count_if(is_badge).alias("badge_rows"),
            F.count_if(~is_badge).alias("account_rows"),
        )
    )


def recover_account_ids(badges: DataFrame, unlinked_accounts: DataFrame) -> DataFrame:
    """Return each sign-in name in ``unlinked_accounts``, with an emplid if exactly one badge holder matches."""
    usage = count_sign_in_usage(
        badges, unlinked_accounts.withColumn("emplid", F.lit(None).cast("int"))
    )
    return (
        usage.filter(F.col("sign_in").isNotNull())
        .groupBy("sign_in")
        .agg(
            F.sum("account_rows").alias("account_rows"),
            F.count("emplid").alias("candidates"),
            F.when(F.count("emplid") == 1, F.min("emplid")).alias("emplid"),
        )
        .filter(F.col("account_rows") > 0)
    )


def sign_in_mismatches(badges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find badge sign-in names whose holder has accounts but none by that name, and look up the actual owners."""
    usage = stage(count_sign_in_usage(badges, accounts)).filter(
        F.col("emplid").isNotNull()
    )
    account_sign_ins = usage.filter(F.col("account_rows") > 0)
    owners = account_sign_ins.groupBy("sign_in").agg(
        F.count("*").alias("owner_count"), F.min("emplid").alias("owner_emplid")
    )

    badge_only = usage.filter(
        (F.col("account_rows") == 0) & F.col("sign_in").isNotNull()
    ).select("emplid", "sign_in")
    mismatched = semi_join(badge_only, account_sign_ins, ["emplid"])
    return lookup_join(mismatched, owners, ["sign_in"]).fillna(
        0, subset=["owner_count"]
    )


def identity_clusters(badges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cluster emplids connected by shared sign-in names, returning each with its cluster's minimum emplid and size."""
    usage = stage(
        count_sign_in_usage(badges, accounts).select("sign_in", "emplid")
    ).filter(F.col("emplid").isNotNull())
    with_sign_in = usage.filter(F.col("sign_in").isNotNull())
    holder_stats = with_sign_in.groupBy("sign_in").agg(
        F.min("emplid").alias("first_holder"), F.count("*").alias("holders")
    )
    edges = (
        lookup_join(
            with_sign_in, holder_stats.filter(F.col("holders") > 1), ["sign_in"]
        )
        .select("emplid", "first_holder")
        .dropna()
    )

    components = connected_components(edges).withColumnRenamed("node", "emplid")
    people = usage.select("emplid").distinct().join(components, "emplid", "left")
    clustered = people.select(
        "emplid", F.coalesce("root", "emplid").alias("cluster_id")
    )
    return add_key_count(clustered, ["cluster_id"], "cluster_size")
