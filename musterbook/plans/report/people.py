"""Per-person aggregates computed directly from the sources.

The sources are unioned and aggregated once. There is no join, so duplicate keys do not fan out, and partial
aggregation reduces a placeholder ID with millions of rows to one row per partition before the only shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag
from musterbook.functions.rules import (
    Predicates,
    account_closed,
    badge_usable,
    overall_status,
)
from musterbook.functions.states import ACTIVE, SUSPENDED, TERMINATED
from musterbook.operators.cleanse import add_missing_columns, union_sources
from musterbook.plans.report.standardize import Sources

# Boolean column that marks rows of the later state in a before/after comparison.
IS_LATER = "is_later"

# The per-person counts that determine whether a person has a status, and which one.
STATUS_COUNTS = (
    "contracts",
    "active_contracts",
    "badges",
    "usable_badges",
    "terminated_badges",
    "accounts",
    "active_accounts",
    "closed_accounts",
)


def aggregate_by_person(
    contracts: DataFrame | None = None,
    badges: DataFrame | None = None,
    accounts: DataFrame | None = None,
    extra: Sequence[Column] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the standard measures and ``extra`` aggregates for every emplid in the given standardized sources.

    ``by`` lists additional grouping columns. Spark prunes any aggregates that the caller does not select, along
    with their input columns.
    """
    source_specs = [
        (df, build_measures)
        for df, build_measures in (
            (contracts, _contract_measures),
            (badges, _badge_measures),
            (accounts, _account_measures),
        )
        if df is not None
    ]
    combined_df = union_sources(df for df, _ in source_specs).filter(
        F.col("emplid").isNotNull()
    )
    agg_exprs = (
        expr.alias(name)
        for _, build_measures in source_specs
        for name, expr in build_measures().items()
    )
    return combined_df.groupBy("emplid", *by).agg(*agg_exprs, *extra)


def everyone(sources: Sources, extra: Sequence[Column] = ()) -> DataFrame:
    """Aggregate all three sources by person."""
    return aggregate_by_person(
        sources.contracts, sources.badges, sources.accounts, extra
    )


def aggregate_contractors(
    sources: Sources, extra: Sequence[Column] = (), counted: DataFrame | None = None
) -> DataFrame:
    """Return the aggregates and ``overall_status`` for each person who has a contract.

    Args:
        counted: precomputed ``STATUS_COUNTS`` per emplid for rows not included in ``sources``. If given, they are
            added to the totals, and all other measures are null because they cannot be determined.
    """
    people = everyone(sources, extra)
    if counted is not None:
        people = _add_counts(people, counted)
    return with_status(people.filter(F.col("contracts") > 0))


def with_status(people: DataFrame) -> DataFrame:
    """Add the highest-priority ``overall_status`` that any of a person's report rows would have.

    Those rows are the Cartesian product of the person's contracts, badges and accounts, so a rule matches one of them
    if and only if each of its predicates is true for at least one row of the corresponding source.
    """
    return people.withColumn("overall_status", overall_status(_person_facts()))


def person_status(sources: Sources, counted: DataFrame | None = None) -> DataFrame:
    """Return one status row per employee number on the roster. See ``aggregate_contractors`` for ``counted``."""
    return aggregate_contractors(sources, counted=counted).select(
        "emplid",
        "overall_status",
        "contracts",
        "active_contracts",
        "badges",
        "active_badges",
        "accounts",
        "active_accounts",
        "last_expire_date",
        "last_logon",
    )


def expand_to_both_states(df: DataFrame) -> DataFrame:
    """Emit each row twice in a single scan, once with ``IS_LATER`` false and once with it true."""
    return df.withColumn(IS_LATER, F.explode(F.array(F.lit(False), F.lit(True))))


def status_transitions(
    contracts: DataFrame, badges: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return people whose status differs between two source states, flagging those whose last active contract lapsed.

    Each standardized source must contain the rows of both states, distinguished by ``IS_LATER``.
    """
    statuses = with_status(
        aggregate_by_person(contracts, badges, accounts, by=[IS_LATER]).filter(
            F.col("contracts") > 0
        )
    )
    is_later = F.col(IS_LATER)
    status = F.col("overall_status")
    has_active_contract = F.col("active_contracts") > 0
    comparison_df = statuses.groupBy("emplid").agg(
        F.max(F.when(~is_later, status)).alias("old_status"),
        F.max(F.when(is_later, status)).alias("new_status"),
        flag(F.bool_and(has_active_contract != is_later)).alias("contract_lapsed"),
    )
    return comparison_df.filter(F.col("old_status") != F.col("new_status"))


def join_fanout(sources: Sources) -> DataFrame:
    """Return people whose multiple badges or accounts cause join fan-out, with the resulting report row counts."""
    report_rows = (
        F.col("contracts")
        * F.greatest("badges", F.lit(1))
        * F.greatest("accounts", F.lit(1))
    )
    return (
        aggregate_contractors(sources)
        .filter((F.col("badges") > 1) | (F.col("accounts") > 1))
        .select(
            "emplid",
            "contracts",
            "badges",
            "accounts",
            report_rows.alias("report_rows"),
            (report_rows - F.col("contracts")).alias("extra_rows"),
        )
    )


def source_coverage(sources: Sources) -> DataFrame:
    """Count people and rows, grouped by which of the three source systems contain the employee number."""
    count_col_by_flag = {
        "in_contracts": "contracts",
        "in_badges": "badges",
        "in_directory": "accounts",
    }
    return (
        everyone(sources)
        .groupBy(
            *(
                (F.col(count_col) > 0).cast("int").alias(name)
                for name, count_col in count_col_by_flag.items()
            )
        )
        .agg(
            F.count("*").alias("people"),
            F.sum("contracts").alias("contract_rows"),
            F.sum("badges").alias("badge_rows"),
            F.sum("accounts").alias("account_rows"),
        )
    )


def has_live_access() -> Column:
    """Return a predicate on per-person aggregates that is true if the person has an active badge or account."""
    return (F.col("active_badges") > 0) | (F.col("active_accounts") > 0)


def _add_counts(people: DataFrame, counted: DataFrame) -> DataFrame:
    combined_df = union_sources(
        df.select("emplid", *STATUS_COUNTS) for df in (people, counted)
    )
    return add_missing_columns(
        combined_df.groupBy("emplid").agg(
            *(F.sum(name).alias(name) for name in STATUS_COUNTS)
        ),
        people.schema,
    )


def _person_facts() -> Predicates:
    return {
        "contract_active": F.col("active_contracts") > 0,
        "no_badge": F.col("badges") == 0,
        "badge_usable": F.col("usable_badges") > 0,
        "badge_terminated": F.col("terminated_badges") > 0,
        "no_account": F.col("accounts") == 0,
        "account_active": F.col("active_accounts") > 0,
        "account_closed": F.col("closed_accounts") > 0,
    }


def _contract_measures() -> dict[str, Column]:
    is_active = F.col("empowhr_status") == ACTIVE
    return {
        "contracts": F.count("empowhr_status"),
        "active_contracts": F.count_if(is_active),
        "last_expire_date": F.max("expire_date"),
        "last_active_expire_date": F.max(F.when(is_active, F.col("expire_date"))),
    }


def _badge_measures() -> dict[str, Column]:
    status = F.col("piv_status")
    return {
        "badges": F.count(status),
        "active_badges": F.count_if(status == ACTIVE),
        "usable_badges": F.count_if(badge_usable()),
        "suspended_badges": F.count_if(status == SUSPENDED),
        "terminated_badges": F.count_if(status == TERMINATED),
    }


def _account_measures() -> dict[str, Column]:
    is_active = F.col("ad_account_status") == ACTIVE
    return {
        "accounts": F.count("ad_account_status"),
        "active_accounts": F.count_if(is_active),
        "closed_accounts": F.count_if(account_closed()),
        "last_logon": F.max("ad_last_logon"),
        "last_active_logon": F.max(F.when(is_active, F.col("ad_last_logon"))),
        "last_modified": F.max("ad_last_modified"),
    }
