"""Summary metrics for dashboards and audits, computed without building the full report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag
from musterbook.functions.rules import NOTE_RULES, overall_status, build_row_predicates
from musterbook.functions.states import ACTIVE, INACTIVE
from musterbook.operators.ordered import before, cumulative_frame
from musterbook.operators.skew import lookup_join
from musterbook.plans.report.condensed import build_condensed_report
from musterbook.plans.report.people import aggregate_contractors, has_live_access
from musterbook.plans.report.standardize import Sources
from musterbook.storage import stage


def review_findings(sources: Sources) -> DataFrame:
    """Return every matching note per emplid, with counts of the report rows that match it and that display it."""
    predicates = build_row_predicates(F.lit(sources.as_of))
    numbered_rules = list(enumerate(NOTE_RULES, start=1))
    match_exprs = [
        F.when(rule.fits(predicates), number) for number, rule in numbered_rules
    ]
    rule_no = F.col("rule_no")
    return (
        build_condensed_report(sources)
        .select("*", F.coalesce(*match_exprs).alias("shown"))
        .select("*", F.explode(F.array(*match_exprs)).alias("rule_no"))
        .filter(rule_no.isNotNull())
        .groupBy("emplid", "rule_no", "empowhr_duplicate_count")
        .agg(
            F.sum("report_rows").alias("fitting_rows"),
            F.sum(F.col("report_rows") * flag(rule_no == F.col("shown"))).alias(
                "shown_rows"
            ),
        )
        .withColumn(
            "note",
            F.coalesce(
                *(
                    F.when(rule_no == number, rule.text())
                    for number, rule in numbered_rules
                )
            ),
        )
        .select("emplid", "rule_no", "note", "fitting_rows", "shown_rows")
    )


def status_cube(sources: Sources) -> DataFrame:
    """Count report rows and people by mission area, worker category and status, with all subtotals.

    ``total_level`` is the grouping ID: a bitmask in which 4, 2 and 1 mark the respective dimension as rolled up.
    """
    badge_dimensions = ["mission_area", "org_association_category"]
    dimensions = [*badge_dimensions, "overall_status"]
    return (
        build_condensed_report(sources, badge_traits=badge_dimensions)
        .withColumn(
            "noted_rows", F.col("report_rows") * flag(F.col("review_notes") != "")
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("report_rows").alias("report_rows"),
            F.sum("noted_rows").alias("noted_rows"),
            F.count_distinct("emplid").alias("people"),
        )
        .select("total_level", *dimensions, "report_rows", "noted_rows", "people")
    )


def status_forecast(sources: Sources, weeks: int = 12) -> DataFrame:
    """Count report rows and people per status on the report day and each of the next ``weeks``, assuming no renewals.

    The sources are joined once. Contracts differ only in their last active week, so each row has one status through
    that week and one after it. These intervals are aggregated first, and only the totals are exploded by week.
    """
    weeks_to_expiry = F.floor(F.datediff("expire_date", F.lit(sources.as_of)) / 7).cast(
        "int"
    )
    last_active_week = F.when(
        F.col("empowhr_status") == ACTIVE, F.least(weeks_to_expiry, F.lit(weeks))
    ).otherwise(-1)
    week = F.col("week")
    start = F.col("start")
    end = F.col("end")
    last_week = F.col("last_week")

    def week_to_date(week_offset: Column) -> Column:
        return F.date_add(F.lit(sources.as_of), week_offset * 7)

    def build_interval(status: str, start_week: Column, end_week: Column) -> Column:
        return F.struct(
            F.lit(status).alias("empowhr_status"),
            start_week.alias("start"),
            end_week.alias("end"),
        )

    interval_array = F.array(
        build_interval(ACTIVE, F.lit(0), last_week),
        build_interval(INACTIVE, last_week + 1, F.lit(weeks)),
    )
    intervals = (
        build_condensed_report(
            sources, contract_traits=[last_active_week.alias("last_week")]
        )
        .drop("empowhr_status")
        .select("*", F.inline(interval_array))
        .filter(start <= end)
        .withColumn(
            "overall_status", overall_status(build_row_predicates(week_to_date(start)))
        )
    )
    # A person's intervals for one status may overlap. To avoid double counting them, skip weeks already covered.
    max_previous_end = F.max(end).over(
        before(Window.partitionBy("emplid", "overall_status").orderBy(start))
    )
    return (
        intervals.withColumn("counted_until", F.coalesce(max_previous_end, F.lit(-1)))
        .groupBy("overall_status", start, end, "counted_until")
        .agg(
            F.sum("report_rows").alias("report_rows"), F.count("emplid").alias("people")
        )
        .withColumn("week", F.explode(F.sequence(start, end)))
        .groupBy(week_to_date(week).alias("report_day"), "overall_status")
        .agg(
            F.sum("report_rows").alias("report_rows"),
            F.sum(F.col("people") * flag(week > F.col("counted_until"))).alias(
                "people"
            ),
        )
    )


def contract_account_scorecard(sources: Sources) -> DataFrame:
    """Rank contract accounts by the number of people with an active badge or account but no active contract."""
    memberships = (
        sources.contracts.dropna(subset=["emplid", "account_no"])
        .groupBy("account_no", "emplid")
        .agg(F.count("*").alias("contracts"))
    )
    exposed_people = aggregate_contractors(sources).filter(
        (F.col("active_contracts") == 0) & has_live_access()
    )
    account_totals = stage(
        lookup_join(
            memberships,
            exposed_people.select("emplid", F.lit(True).alias("is_exposed")),
            ["emplid"],
        )
        .groupBy("account_no")
        .agg(
            F.sum("contracts").alias("contracts"),
            F.count("*").alias("people"),
            F.count("is_exposed").alias("exposed_people"),
        )
    )
    # Rank distinct counts to keep the unpartitioned window small: n memberships yield at most about sqrt(2n) of them.
    higher_ranked_count = F.sum("count").over(
        cumulative_frame(Window.orderBy(F.desc("exposed_people")))
    ) - F.col("count")
    ranks = (
        account_totals.groupBy("exposed_people")
        .count()
        .select("exposed_people", (higher_ranked_count + 1).alias("exposure_rank"))
    )
    return lookup_join(account_totals, ranks, ["exposed_people"]).select(
        "account_no",
        "contracts",
        "people",
        "exposed_people",
        (F.col("exposed_people") / F.col("people")).alias("exposed_share"),
        "exposure_rank",
    )


def audit_sample(sources: Sources, samples_per_status: int = 25) -> DataFrame:
    """Return a reproducible sample: the people in each status with the smallest SHA-256 of ``<report day>:<emplid>``.

    Spark applies the limit within each partition before the shuffle, so no task has to process all rows of a status.
    """
    sample_hash = F.sha2(
        F.concat(
            F.lit(f"{sources.as_of.isoformat()}:"), F.col("emplid").cast("string")
        ),
        256,
    )
    return (
        aggregate_contractors(sources)
        .withColumn("draw", sample_hash)
        .withColumn(
            "pick_no",
            F.row_number().over(
                Window.partitionBy("overall_status").orderBy("draw", "emplid")
            ),
        )
        .filter(F.col("pick_no") <= samples_per_status)
        .select("overall_status", "pick_no", "emplid", "draw")
    )
