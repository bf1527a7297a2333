"""Predefined identity resolution queries over the badge and directory tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.identity import names, sign_ins
from musterbook.plans.report.inputs import load_accounts, load_badges
from musterbook.plans.report.standardize import unlinked_accounts
from musterbook.sources.dataset import Dataset


def recover_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing employee IDs for accounts from badges with the same sign-in name.

    Accounts without an employee ID are missed by every check.
    """
    dataset = Dataset(spark, data_dir)
    return sign_ins.recover_account_ids(
        load_badges(dataset), unlinked_accounts(dataset.table("directory_accounts"))
    )


def sign_in_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badges whose sign-in name matches none of the holder's accounts.

    The name may be outdated or belong to someone else.
    """
    dataset = Dataset(spark, data_dir)
    return sign_ins.sign_in_mismatches(load_badges(dataset), load_accounts(dataset))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employee IDs that are connected by shared sign-in names.

    A cluster with multiple IDs indicates a duplicate identity or a data error.
    """
    dataset = Dataset(spark, data_dir)
    return sign_ins.identity_clusters(load_badges(dataset), load_accounts(dataset))


def fuzzy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match accounts without an employee ID to badge holders by name, within an edit distance of 2.

    Use it as a fallback when no sign-in name matches.
    """
    dataset = Dataset(spark, data_dir)
    return names.fuzzy_name_matches(
        load_badges(dataset), unlinked_accounts(dataset.table("directory_accounts"))
    )
