"""Tests for the ML models, including holdout performance and data leakage checks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from musterbook.models import (
    account_link,
    departure_text,
    queries,
    review_outcome,
    themes,
)
from musterbook.models.queries import ACCOUNT_HOLDOUT_CUTOFF, REVIEW_HOLDOUT_CUTOFF
from musterbook.models.scoring import Scorer
from musterbook.plans.report.inputs import load_badges, load_sources
from musterbook.sources.dataset import Dataset
from musterbook.sources.tables import Table
from tests import awkward, brute_force
from tests.support import assert_same_rows, collect_rows, query_sql_result


def area_under_roc(scored: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in scored if label is target]
        for target in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 50
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )


def read_quality_metrics(model_dir):
    return Table(model_dir / "quality").read().first()


def test_revocation_model_trains_only_on_reviews_before_cutoff(
    spark, sample_dir, warehouse
):
    data = Dataset(spark, sample_dir)
    model_dir = warehouse.root / "all"
    sources = load_sources(data)
    decisions = data.table("review_decisions")
    result = review_outcome.score_contractors(
        sources, decisions, REVIEW_HOLDOUT_CUTOFF, model_dir
    )
    scores = {row.emplid: row for row in result.collect()}
    assert scores.keys() == {
        emplid
        for (emplid,) in query_sql_result(
            "person_status", sample_dir, "SELECT emplid FROM result"
        )
    }

    reviews_sql = "SELECT emplid, decided_at, decision FROM review_decisions JOIN result ON spelling = employee_id"
    reviews = [
        row
        for row in query_sql_result("employee_numbers", sample_dir, reviews_sql)
        if row[0] in scores and row[2]
    ]
    train_counts = Counter(
        emplid for emplid, ts, _ in reviews if ts < REVIEW_HOLDOUT_CUTOFF
    )
    assert all(
        row.training_reviews == train_counts[emplid] for emplid, row in scores.items()
    )
    holdout_scores = [
        (scores[emplid].revoke_score, label == "revoke")
        for emplid, ts, label in reviews
        if ts >= REVIEW_HOLDOUT_CUTOFF
    ]
    assert area_under_roc(holdout_scores) >= 0.8
    assert read_quality_metrics(model_dir).area_under_roc == pytest.approx(
        area_under_roc(holdout_scores)
    )

    rescored = Scorer.load(model_dir).score(
        review_outcome.build_person_features(sources), "revoke_score"
    )
    assert_same_rows(
        rescored.select("emplid", "revoke_score"),
        result.select("emplid", "revoke_score"),
    )
    train_df = decisions.filter("decided_at < TIMESTAMP_NTZ '2024-06-25'")
    assert_same_rows(
        review_outcome.score_contractors(
            sources, train_df, REVIEW_HOLDOUT_CUTOFF, warehouse.root / "early"
        ),
        result,
    )


def test_single_class_training_data_gives_neutral_score(spark, awkward_dir, warehouse):
    data = Dataset(spark, awkward_dir)
    keep_decisions = data.table("review_decisions").filter("decision = 'keep'")
    result = review_outcome.score_contractors(
        load_sources(data), keep_decisions, REVIEW_HOLDOUT_CUTOFF, warehouse.root
    )
    assert collect_rows(result.select("revoke_score").distinct()) == [(0.5,)]


def test_disabled_account_model_trains_only_on_descriptions_before_cutoff(
    spark, sample_dir, warehouse
):
    result = {
        row.description: row
        for row in queries.description_disable_model(spark, sample_dir).collect()
    }
    accounts = [
        row
        for row in brute_force.read(sample_dir, "directory_accounts")
        if row["description"] is not None
    ]
    counts = Counter(
        (row["description"], row["accountdisabled"] == "Disabled") for row in accounts
    )
    assert {text: row[1:3] for text, row in result.items()} == {
        text: (counts[text, True], counts[text, False]) for text, _ in counts
    }
    holdout = [
        row
        for row in accounts
        if (row["accountlastmodified"] or dt.datetime.max) >= ACCOUNT_HOLDOUT_CUTOFF
    ]
    scored = [
        (result[row["description"]].disable_score, row["accountdisabled"] == "Disabled")
        for row in holdout
    ]
    assert area_under_roc(scored) >= 0.8

    masked_label = F.expr(
        "if(accountlastmodified < TIMESTAMP_NTZ '2024-04-01', accountdisabled, 'Disabled')"
    )
    directory = (
        Dataset(spark, sample_dir)
        .table("directory_accounts")
        .withColumn("accountdisabled", masked_label)
    )
    rescored = departure_text.score_descriptions(
        directory, ACCOUNT_HOLDOUT_CUTOFF, warehouse.root
    )
    assert_same_rows(
        rescored.select("description", "disable_score"),
        [(text, row.disable_score) for text, row in result.items()],
    )


def test_predicted_owners_match_ids_recovered_from_sign_in_names(
    spark, sample_dir, warehouse
):
    data = Dataset(spark, sample_dir)
    result = account_link.predict_owners(
        load_badges(data), data.table("directory_accounts"), warehouse.root
    ).collect()
    names_sql = "SELECT displayname, lower(trim(userprincipalname, ' ')) FROM result WHERE displayname IS NOT NULL"
    unlinked = query_sql_result("unlinked_accounts", sample_dir, names_sql)
    assert {row.displayname: row.account_rows for row in result} == Counter(
        name for name, _ in unlinked
    )
    assert all(
        row.match_score is None if row.emplid is None else 0 <= row.match_score <= 1
        for row in result
    )

    predicted = {row.displayname: row.emplid for row in result}
    owners = dict(
        query_sql_result(
            "recover_account_ids",
            sample_dir,
            "SELECT sign_in, emplid FROM result WHERE candidates = 1",
        )
    )
    hits = [
        predicted[name] == owners[sign_in]
        for name, sign_in in unlinked
        if sign_in in owners
    ]
    assert len(hits) >= 100 and sum(hits) / len(hits) >= 0.9
    assert tuple(read_quality_metrics(warehouse.root)) == pytest.approx(
        (len(hits), sum(hits) / len(hits))
    )


def test_name_matching_handles_common_variants(spark, tmp_path, every_key_heavy):
    # These names are fictional.
    people = [
        (1, "Müller-Ott", "Anna", None),
        (2, "Stone", "Ben", "Karl"),
        (3, "STONE", "Ben", "T"),
    ]
    expected = {
        "Mullerott, Anna (CTR)": 1,
        "Anna Mu\u0308ller-Ott": 1,
        "MULLER-OT, ANA": 1,
        "Stone, Ben T.": 3,
        "Ben K. Stone": 2,
        "Service 12": None,
        "": None,
    }
    columns = ("employee_id", "last_name", "first_name", "middle_name")
    tables = {
        "badges_west": [dict(zip(columns, person)) for person in people],
        "directory_accounts": [{"displayname": name} for name in [*expected, None]],
    }
    result = queries.account_link_model(spark, awkward.write_tables(tmp_path, tables))
    assert dict(collect_rows(result.select("displayname", "emplid"))) == expected


def test_themes_recover_synthetic_description_groups(spark):
    templates = [
        "Left on 2024-01-{}",
        "Help desk, room {}",
        "HELP DESK shift {}",
        "parental leave until week {}",
        "{}",
    ]
    rows = [
        (template.format(n), "Enabled") for template in templates for n in range(20)
    ] + [(None, None)]
    directory = spark.createDataFrame(
        rows, "description string, accountdisabled string"
    )
    assigned = themes.assign_themes(themes.count_normalized_descriptions(directory))
    assert_same_rows(
        themes.summarize_themes(assigned).select("top_terms", "accounts"),
        [
            ("desk, help, room, shift", 40),
            ("left, on", 20),
            ("leave, parental, until, week", 20),
            ("", 20),
        ],
    )


def test_rare_disabled_account_description_gets_its_own_theme(spark, data_root):
    directory = Dataset(spark, str(data_root / "sf0.1")).table("directory_accounts")
    injected = spark.range(60).selectExpr(
        "'Sabbatical abroad' AS description", "'Disabled' AS accountdisabled"
    )
    description_counts = themes.count_normalized_descriptions(
        directory.select(injected.columns).union(injected)
    )
    result = themes.summarize_themes(themes.assign_themes(description_counts)).filter(
        "example = 'Sabbatical abroad'"
    )
    assert directory.count() > 40_000
    assert collect_rows(result.select("theme", "accounts", "disabled_share")) == [
        ("sabbatical abroad", 60, 1.0)
    ]


def test_themes_cover_every_description(spark, data_dir):
    result = queries.description_themes(spark, data_dir).collect()
    texts = [
        row["description"]
        for row in brute_force.read(data_dir, "directory_accounts")
        if row["description"] is not None
    ]
    assert sum(row.accounts for row in result) == len(texts)
    assert sum(row.descriptions for row in result) == len(set(texts))


def test_injected_anomaly_ranks_first_without_being_flagged_by_rules(spark, tmp_path):
    ids = [str(n) for n in range(1, 200)]
    logon = dt.datetime(2024, 6, 14)
    tables = {
        "contract_roster": [
            {"id": n, "contract_status": "A", "expire_date": "2025-01-01"} for n in ids
        ],
        "badges_north": [
            {"employee_id": n, "current_issuance_status": "ACTIVE"} for n in ids
        ],
        "directory_accounts": [
            {"employeeid": n, "lastlogon": logon} for n in ids + ["77"] * 8
        ],
    }
    top_row = (
        queries.access_anomalies(spark, awkward.write_tables(tmp_path, tables))
        .filter("anomaly_rank = 1")
        .first()
    )
    assert (top_row.emplid, top_row.main_reason, top_row.overall_status) == (
        77,
        "accounts: 8-15",
        "Active",
    )


def test_each_person_is_ranked_exactly_once(spark, data_dir):
    result = queries.access_anomalies(spark, data_dir).orderBy("anomaly_rank").collect()
    assert [row.anomaly_rank for row in result] == list(
        range(1, len({row.emplid for row in result}) + 1)
    )
    assert result == sorted(result, key=lambda row: (-row.anomaly_score, row.emplid))
    assert (
        len(result)
        >= query_sql_result(
            "source_coverage", data_dir, "SELECT sum(people) FROM result"
        )[0][0]
    )
