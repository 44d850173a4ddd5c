"""Tests that skew-resistant operators match the equivalent standard window or join."""

import random
import statistics
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import balancing, calendar, components, ordered
from ledgerloom.operators.balancing import salted_join, spread
from ledgerloom.operators.clipping import clip_outliers
from ledgerloom.operators.profile import count_missing_values
from ledgerloom.operators.spelling import find_single_edit_links
from ledgerloom.session import changed_settings
from ledgerloom.sources.tables import read_table
from ledgerloom.statements.balances import find_unreconciled_rows
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture
def series(spark):
    """Return three groups with one hot key and sparse positions, some of them negative."""
    return spark.range(600).selectExpr(
        "greatest(id % 8, 5) AS key",
        "id * id - 900 AS position",
        "nullif(pmod(hash(id), 7), 3) AS value",
        "CAST(pmod(hash(id), 40) * 77.7 AS DECIMAL(18, 2)) AS amount",
    )


@pytest.mark.parametrize("bits", [0, 10, 40])
def test_running_sums_match_standard_window(series, bits):
    block = ordered.position_block("position", bits)
    result = ordered.running_sums(
        series, ["key"], "position", block, {"value": F.col("value")}
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    value_sum = F.sum("value")
    expected = series.select(
        "*", F.zeroifnull(value_sum.over(preceding_window)), value_sum.over(key_window)
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


@pytest.mark.parametrize("bits", [0, 10, 40])
def test_previous_row_matches_standard_lag(series, bits):
    block = ordered.position_block("position", bits)
    result = ordered.with_previous_row(series, ["key"], ["position"], block, ["value"])
    lagged_value = F.lag("value").over(Window.partitionBy("key").orderBy("position"))
    assert collect_sorted_rows(
        result.select("position", "previous.value")
    ) == collect_sorted_rows(series.select("position", lagged_value))


@pytest.mark.parametrize("operator", [ordered.running_sums, ordered.with_nearest])
@pytest.mark.parametrize("order", ["position", ["position", "amount"]])
def test_results_match_with_and_without_blocks(series, operator, order):
    unblocked_df, blocked_df = (
        operator(series, ["key"], order, block, {"twice": F.col("value") * 2})
        for block in (None, ordered.position_block("position", 10))
    )
    assert sorted(unblocked_df.dtypes) == sorted(blocked_df.dtypes)
    assert collect_sorted_rows(unblocked_df) == collect_sorted_rows(
        blocked_df.select(*unblocked_df.columns)
    )


def test_distribution_gives_exact_median_and_stddev(series):
    result = (
        ordered.amount_distribution(series, ["key"], "amount")
        .groupBy("key")
        .agg(
            ordered.distribution_median("amount"), ordered.distribution_stddev("amount")
        )
    )
    expected = series.groupBy("key").agg(F.median("amount"), F.stddev_samp("amount"))
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))


@pytest.mark.parametrize("bits", [0, 1, 3])
def test_reconciliation_matches_sql_with_small_blocks(spark, medium_tables, bits):
    result = find_unreconciled_rows(read_table(spark, medium_tables, "bank_rows"), bits)
    assert_matches_sql(result, medium_tables, "balance_reconciliation")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, how):
    df = spark.range(3000).selectExpr(
        "nullif(if(id % 3 = 0, id % 50, id % 3), 2) AS key", "id"
    )
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "id AS found")
    result = salted_join(df, lookup_df, ["key"], how, min_rows=10)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(9000).selectExpr("id AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with changed_settings(spark, shuffle_join_conf):
        joined_df = salted_join(df, lookup_df, ["key"], min_rows=10)
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 1000


@pytest.mark.parametrize("usual_size", [1, 10**7])
def test_skew_detection_flags_only_outlier_keys_at_any_scale(spark, usual_size):
    keys_df = spark.range(3).withColumn("bucket", balancing.key_bucket(["id"]))
    bucket_sizes = dict.fromkeys(range(balancing._MAX_BUCKETS), usual_size)
    bucket_sizes[keys_df.first().bucket] = 10**9
    assert collect_sorted_rows(
        keys_df.filter(balancing.is_skewed_key(["id"], bucket_sizes)).select("id")
    ) == [(0,)]


def test_partition_count_scales_with_row_count(spark):
    partitioned_dfs = [
        balancing.partition_by_key(spark.range(9), ["id"], row_count)
        for row_count in (0, 10**7, 10**8)
    ]
    parallelism = spark.sparkContext.defaultParallelism
    assert [df.rdd.getNumPartitions() for df in partitioned_dfs] == [
        parallelism,
        100,
        1000,
    ]


def test_spread_repartitions_only_underpartitioned_input(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=parallelism * 3)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(0, 100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_days_between_nested_and_adjacent_spans(spark):
    spans = [(1, 10), (2, 3), (5, 6), (11, 11), (14, 20), (14, 14)]
    rows = [(1, date(2024, 2, start), date(2024, 2, end)) for start, end in spans]
    df = spark.createDataFrame(rows, "key int, start date, end date")
    gaps_df = calendar.days_between_spans(df, ["key"], "start", "end")
    assert [[day.day for day in row[1:]] for row in collect_sorted_rows(gaps_df)] == [
        [12, 11, 14],
        [13, 11, 14],
    ]


def test_finds_missing_days_between_consecutive_rows(spark):
    rng = random.Random(1)
    days = [date(1969, 11, 1) + timedelta(offset) for offset in range(150)]
    sample_rates = {None: 0.5, 1: 0.02, 2: 0.9, 3: 1}
    days_by_key = {
        key: [day for day in days if rng.random() < rate]
        for key, rate in sample_rates.items()
    }
    rows = [
        (key, day)
        for key, active_days in days_by_key.items()
        for day in [*active_days, *active_days, None]
    ]
    expected = [
        (key, day, previous_day, next_day)
        for key, active_days in days_by_key.items()
        for previous_day, next_day in pairwise(active_days)
        for day in days
        if previous_day < day < next_day
    ]
    df = spark.createDataFrame(rows, "key int, day date")
    assert_same_rows(
        collect_sorted_rows(calendar.find_missing_days(df, ["key"], "day")), expected
    )
    monthly_spans = collect_sorted_rows(
        calendar.active_spans(df.filter("key = 3"), ["key"], "day")
    )
    assert [(end - start).days + 1 for _, start, end in monthly_spans] == [
        30,
        31,
        31,
        28,
        30,
    ]


def test_fills_missing_months_across_year_boundary(spark):
    rows = [
        (1, date(2023, 11, 1), 5),
        (1, date(2024, 2, 1), 7),
        (2, date(2024, 1, 1), 9),
    ]
    df = spark.createDataFrame(rows, "key int, month date, value int")
    filled_rows = collect_sorted_rows(
        calendar.fill_with_zeros(df, ["key"], "month", "month")
    )
    assert [(key, month.month, value) for key, month, value in filled_rows] == [
        (1, 11, 5),
        (1, 12, 0),
        (1, 1, 0),
        (1, 2, 7),
        (2, 1, 9),
    ]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame(
        [(float("nan"), ""), (None, " ")], "number double, text string"
    )
    assert collect_sorted_rows(count_missing_values(df)) == [
        ("number", 2, 100, 1),
        ("text", 1, 50, 2),
    ]


@pytest.mark.parametrize("min_rows_to_split", [0, 50_000])
def test_connected_components_of_shuffled_chain_and_star(
    spark, monkeypatch, min_rows_to_split
):
    monkeypatch.setattr(components, "MIN_ROWS_TO_SPLIT", min_rows_to_split)
    chain = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(500, 600)],
        (700, 700),
    ]
    result = components.connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    expected = dict.fromkeys(range(1, 400), 0) | dict.fromkeys(
        [*range(501, 600), 900], 500
    )
    assert collect_sorted_rows(result) == sorted(expected.items())


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.mark.parametrize("padding", [0, 61])
def test_single_edit_links_match_brute_force_components(spark, padding):
    vocabulary = [
        "".join(letters)
        for size in (3, 4, 5, 6)
        for letters in product("ab🎁", repeat=size)
    ]
    words = random.Random(2).sample(vocabulary, 120)
    rows = [("a" * padding + word + "b" * padding, word) for word in words]
    links = collect_sorted_rows(
        find_single_edit_links(
            spark.createDataFrame(rows, ["text", "word"]), "text", "word"
        )
    )
    brute_force_links = [
        pair for pair in combinations(words, 2) if edit_distance(*pair) == 1
    ]
    assert all(edit_distance(*link) == 1 for link in links)
    assert reference_connected_components(
        words, links
    ) == reference_connected_components(words, brute_force_links)


def reference_clip_outliers(values, max_passes):
    inliers, passes = values, 0
    while passes < max_passes and len(inliers) > 1:
        threshold = statistics.mean(inliers) + 3 * statistics.stdev(inliers)
        if max(inliers) <= threshold:
            break
        inliers, passes = [value for value in inliers if value <= threshold], passes + 1
    return (
        passes,
        len(inliers),
        len(values) - len(inliers),
        float(statistics.mean(inliers)),
        max(inliers),
    )


@pytest.mark.parametrize("max_packed_values", [0, 5, 1000])
def test_clipping_matches_reference_for_packed_and_distributed_groups(
    spark, max_packed_values
):
    rng = random.Random(4)
    groups = {
        "single": [5],
        "equal": ["0.1"] * 30,
        "exactly on the limit": [*[10] * 17, 7, 13],
        "large and close": [*["1000000000.01"] * 30, "1000000000.02"],
        "never settles": [*[1] * 300, *(4**power for power in range(9))],
        "heavy tail": [f"{rng.lognormvariate(3, 1.2):.2f}" for _ in range(300)],
    }
    groups = {
        name: [Decimal(value) for value in values] for name, values in groups.items()
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "name string, amount decimal(18,2)")
    result = clip_outliers(df, ["name"], "amount", 4, max_packed_values)
    assert_same_rows(
        collect_sorted_rows(result),
        [
            (name, *reference_clip_outliers(values, 4))
            for name, values in groups.items()
        ],
    )
