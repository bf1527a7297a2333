"""Check that skew-aware operators match their naive equivalents and distribute hot keys across partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from musterbook.operators import ordered, skew, spelling
from musterbook.operators.components import connected_components
from musterbook.operators.skew import (
    ROWS_PER_SLICE_SETTING,
    anti_join,
    add_key_count,
    salted_left_join,
    fits_broadcast,
    lookup_join,
    semi_join,
)
from musterbook.operators.spelling import closest_matches
from musterbook.storage import scratch, stage
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, get_plan_input_columns


@pytest.fixture
def many_partitions(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(params=["1", "7", "56", "100000"])
def any_chunk_size(settings, request):
    settings({ROWS_PER_SLICE_SETTING: request.param})


def create_keyed_df(spark, value_column: str, rows_per_key: dict):
    rows = [(key, n % 3) for key, size in rows_per_key.items() for n in range(size)]
    return spark.createDataFrame(rows, f"key int, {value_column} int")


def largest_partition_fraction(df) -> float:
    sizes = [
        row["count"]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("count"), F.max(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_salted_join_matches_left_join_with_skew_on_either_side(spark, every_key_heavy):
    left = create_keyed_df(spark, "a", {1: 40, 2: 1, 3: 2, 4: 9, 5: 1, 6: 6, None: 12})
    right_b = create_keyed_df(spark, "b", {1: 2, 2: 30, 6: 6, 7: 20, None: 5})
    right_c = create_keyed_df(spark, "c", {1: 1, 3: 25, 5: 1, 6: 6, None: 5})
    with_counts = left.withColumn("n", F.count("*").over(Window.partitionBy("key")))
    assert_same_rows(
        salted_left_join(left, [right_b, right_c], "key", count_as="n"),
        with_counts.join(right_b, "key", "left").join(right_c, "key", "left"),
    )


def test_lookup_matches_null_keys(spark, every_key_heavy):
    result = lookup_join(
        create_keyed_df(spark, "a", {1: 9, 2: 1, None: 9}),
        create_keyed_df(spark, "b", {1: 1, None: 1}),
        ["key"],
    )
    assert_same_rows(
        result.groupBy("key", "b").count(), [(1, 0, 9), (2, None, 1), (None, 0, 9)]
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_semi_and_anti_joins_are_complementary(
    spark, every_key_heavy, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    left = create_keyed_df(spark, "a", {1: 9, 2: 7, None: 5})
    right = stage(create_keyed_df(spark, "b", {1: 3, 3: 1, None: 2}))
    assert fits_broadcast(right) == (broadcast_limit != "-1")
    assert_same_rows(
        semi_join(left, right, ["key"]), left.filter("key IS DISTINCT FROM 2")
    )
    assert_same_rows(anti_join(left, right, ["key"]), left.filter("key = 2"))


@pytest.mark.parametrize(
    ("words", "null_at"),
    [(skew.MAX_FILTER_WORDS, 0), (skew.MAX_FILTER_WORDS, 1), (1, 1)],
)
def test_semi_and_anti_joins_are_exact_above_broadcast_threshold(
    spark, settings, monkeypatch, words, null_at
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    monkeypatch.setattr(skew, "MAX_FILTER_WORDS", words)
    df = stage(
        spark.range(12_000).selectExpr(
            f"md5(string(nullif(id % 6000, {null_at}))) AS key", "id AS v"
        )
    )
    for join, expected_filter in ((semi_join, "v % 3 = 0"), (anti_join, "v % 3 > 0")):
        with scratch(spark) as scratch_dir:
            result = join(df, df.filter("v % 3 = 0"), ["key"], scratch_dir)
            assert any(
                "v" in columns for columns in get_plan_input_columns(result, "Exchange")
            ) == (words == 1)
            assert_same_rows(result, df.filter(expected_filter))


def test_identical_hot_key_rows_are_distributed_across_partitions(
    spark, many_partitions
):
    skewed_df = spark.range(0, 900_000, numPartitions=32).select(
        F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(-1, 900_000).toDF("key").withColumn("payload", F.col("key"))
    assert largest_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 0.5
    assert largest_partition_fraction(add_key_count(skewed_df, ["key"], "n")) < 0.3
    assert (
        largest_partition_fraction(salted_left_join(skewed_df, [lookup_df], "key"))
        < 0.3
    )
    assert (
        largest_partition_fraction(salted_left_join(lookup_df, [skewed_df], "key"))
        < 0.3
    )


@pytest.fixture
def events(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([1, 1, 1, 2, None, n]), n, rng.choice([None, 1, 1, 1, 2]))
        for n in range(3, 400)
    ]
    return spark.createDataFrame(rows, "key int, at int, value int")


def test_running_aggregates_match_window_functions(events, any_chunk_size):
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("at")
    aggregates = {
        "a": ordered.previous_row(value),
        "b": ordered.max_before(value),
        "c": ordered.trailing_values(F.col("at"), 3),
        "d": ordered.sum_before(F.col("at")),
    }
    expected = events.select(
        "*",
        F.lag(F.struct(value)).over(window),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.collect_list("at").over(window.rowsBetween(-3, -1)).cast("string"),
        F.coalesce(
            F.sum("at").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    actual = ordered.add_running_aggregates(events, ["key"], ["at"], **aggregates)
    assert_same_rows(actual.withColumn("c", F.col("c").cast("string")), expected)


def test_runs_are_merged_across_chunk_boundaries(events, any_chunk_size):
    expected = {}
    for key, event_time, value in events.collect():
        runs = expected.setdefault(key, [])
        if not runs or runs[-1]["value"] != value:
            if runs:
                runs[-1]["following"] = (event_time,)
            runs.append(
                {
                    "value": value,
                    "run_no": len(runs) + 1,
                    "rows": 0,
                    "first": (event_time,),
                    "last": None,
                    "following": None,
                }
            )
        runs[-1] |= {"rows": runs[-1]["rows"] + 1, "last": (event_time,)}
    actual = ordered.collapse_runs(events, ["key"], ["at"], state=["value"])
    assert_same_rows(
        actual, [(key, *run.values()) for key, runs in expected.items() for run in runs]
    )


def test_hot_key_is_not_sorted_in_a_single_task(spark, many_partitions):
    skewed_df = spark.range(600_000).select(
        F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key"), "id"
    )
    result = ordered.add_running_aggregates(
        skewed_df, ["key"], ["id"], last=ordered.previous_row("id")
    )
    assert largest_partition_fraction(result) < 0.2


def test_row_numbers_are_consecutive_across_partitions(events, many_partitions):
    order = [F.desc_nulls_last("value"), F.asc("at")]
    expected = events.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert_same_rows(ordered.number_rows(events, ["key"], order, "n"), expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark, many_partitions):
    nodes = random.Random(2).sample(range(-5000, 5000), 1500)
    path = nodes[:1000]
    star = nodes[1000:1400]
    cycle = nodes[1400:1499]
    isolated = nodes[1499]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, [*cycle[1:], cycle[0]]),
        (isolated, isolated),
    ]
    expected = [
        (node, min(group))
        for group in (path, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, "a int, b int")), expected
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int")).isEmpty()


@pytest.mark.parametrize("crowd", [0, 2, 1000])
def test_closest_matches_agree_with_brute_force(spark, crowd):
    rng, alphabet = random.Random(crowd), "abcé😀 "

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text

    seeds = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(16), *range(4, 16), 40, 90]
    ]
    targets = {add_typos(seed) for seed in seeds * 4}
    probes = {add_typos(target) for target in sorted(targets) * 5}
    expected = []
    for probe in probes:
        distances = {target: edit_distance(probe, target) for target in targets}
        expected += [
            (probe, target, d)
            for target, d in distances.items()
            if d == min(distances.values()) <= 2
        ]
    dfs = (
        spark.createDataFrame([(text,) for text in [*texts, *texts, None]], "t string")
        for texts in (probes, targets)
    )
    assert_same_rows(closest_matches(*dfs, crowd=crowd), expected)


def test_two_character_names_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    alphabet = [chr(0x4E00 + n) for n in range(150)]
    probes, targets = (
        {", ".join(rng.choices(alphabet, k=2)) for _ in range(400)} for _ in range(2)
    )
    original_near_pairs = spelling.near_pairs
    pair_counts = []

    def spy_near_pairs(*args):
        pair_counts.append((pairs := original_near_pairs(*args)).count())
        return pairs

    monkeypatch.setattr(spelling, "near_pairs", spy_near_pairs)
    actual = closest_matches(
        *(spark.createDataFrame(zip(texts), "t string") for texts in (probes, targets))
    )
    expected = []
    for probe in probes:
        distances = {target: edit_distance(probe, target) for target in targets}
        min_dist = min(distances.values())
        expected += [
            (probe, target, min_dist)
            for target, distance in distances.items()
            if distance == min_dist
        ]
    assert_same_rows(actual, expected)
    assert sum(pair_counts) < len(probes) * len(targets) / 20
