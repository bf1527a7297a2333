"""Report query entry points over the roster, badge and directory tables in a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.ingest.silver import write_silver
from musterbook.plans.report import backtest, master, people, summaries, worklists
from musterbook.plans.report.inputs import (
    load_accounts,
    load_badges,
    load_contracts,
    load_sources,
)
from musterbook.plans.report.standardize import flag_duplicates
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse


def master_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver tables, publish the status report from them, and return the stored report.

    The report identifies people whose badge or account status is inconsistent with their contract.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.empty(dataset)
    write_silver(warehouse, dataset.bronze_tables(), dataset.run_time)
    return master.publish_report(
        warehouse, dataset.table("directory_accounts"), dataset.report_day
    )


def standardize_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contract with a typed employee number, typed dates, its status and a duplicate flag.

    All reports are built on this standardized view of the roster.
    """
    return flag_duplicates(load_contracts(Dataset(spark, data_dir), all_rows=True))


def standardize_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every badge record with a typed employee number and its status.

    Unlike the report, this includes badges with no matching contract.
    """
    return load_badges(Dataset(spark, data_dir), all_rows=True)


def standardize_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account that has a non-sentinel employee ID, with a typed employee number and its status.

    This is the view of the directory that the report uses.
    """
    return load_accounts(Dataset(spark, data_dir))


def person_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one status row per employee number on the roster.

    Use this for headcounts, since the report can have multiple rows per person.
    """
    return people.person_status(load_sources(Dataset(spark, data_dir)))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employee numbers whose multiple badges or accounts cause join fan-out.

    These explain why the report has more rows than the roster.
    """
    return people.join_fanout(load_sources(Dataset(spark, data_dir)))


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee numbers by which of the three source systems contain them.

    This shows how much of each system is excluded from the report.
    """
    return people.source_coverage(load_sources(Dataset(spark, data_dir)))


def review_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching review notes for each person, including those masked by a higher-priority note.

    A report row shows only its first matching note.
    """
    return summaries.review_findings(
        load_sources(Dataset(spark, data_dir), all_rows=True)
    )


def status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report by mission area, worker category and status, with all subtotals.

    Dashboards can query this cube without scanning the report.
    """
    return summaries.status_cube(load_sources(Dataset(spark, data_dir), all_rows=True))


def status_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the report's statuses over the next twelve weeks, assuming no contract is renewed.

    Use this to estimate the upcoming review workload.
    """
    return summaries.status_forecast(
        load_sources(Dataset(spark, data_dir), all_rows=True)
    )


def contract_account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contract accounts by the number of people who have access but no active contract.

    Use this to prioritize offboarding follow-up.
    """
    return summaries.contract_account_scorecard(load_sources(Dataset(spark, data_dir)))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of 25 people per status.

    An auditor can reproduce it from the report day and the employee numbers.
    """
    return summaries.audit_sample(load_sources(Dataset(spark, data_dir)))


def review_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each mission area's ordered review queue as CSV, and return all queues.

    People with the most recent logons are the most urgent and come first.
    """
    dataset = Dataset(spark, data_dir)
    queue = worklists.build_review_queue(load_sources(dataset))
    worklists.publish_worklists(queue, Warehouse.empty(dataset).root / "worklists")
    return queue


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of each status and note against access revocations.

    This shows which rules find real cases and which only produce false positives.
    """
    dataset = Dataset(spark, data_dir)
    return backtest.rule_backtest(
        load_sources(dataset), dataset.table("review_decisions")
    )
