"""Test the skew-resistant operators against naive implementations on data with a hot key."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import joins
from ledgerloom.operators.components import component_roots
from ledgerloom.operators.ordering import (
    OrderedGroups,
    lead_value,
    add_row_numbers,
    previous,
    running_count,
    running_max,
    reverse_running_min,
)
from ledgerloom.session import settings
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import create_small_dataframe
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def events(spark):
    """Return about 6,000 skewed rows, where half share one key and half share one value."""
    rng = random.Random(0)
    keys = ["hot"] * 50 + ["warm"] * 20 + [f"cold{i}" for i in range(30)]
    rows = [
        (rng.choice(keys), time, rng.choice([0, rng.randint(-500, 900)]))
        for time in rng.sample(range(100_000), 6_000)
    ]
    rows.append(("lone", 1, 1))
    return materialize(
        create_small_dataframe(spark, rows, "key STRING, time INT, value INT")
    )


def test_skewed_group_is_split_into_small_slices(events):
    slice_counts_df = (
        OrderedGroups.of(events, ["key"], ["time"])
        .sliced.groupBy("key", "_slice")
        .count()
    )
    assert (
        max(size for (size,) in collect_sorted_rows(slice_counts_df, "count"))
        < 6_000 / 10
    )


@pytest.mark.parametrize("shuffle_width", ["8", "5000"])
def test_sliced_windows_match_native_windows(spark, events, shuffle_width):
    value = F.col("value")
    with settings(spark, {"spark.sql.shuffle.partitions": shuffle_width}):
        groups = OrderedGroups.of(events, ["key"], ["time"])
    sliced = groups.with_columns(previous=previous("value"))
    sliced = sliced.with_columns(rises=running_count(value > F.col("previous")))
    window = Window.partitionBy("key").orderBy("time")
    expected_df = events.withColumn("previous", F.lag(value).over(window))
    expected_df = expected_df.withColumn(
        "rises", F.count_if(value > F.col("previous")).over(window)
    )
    assert collect_sorted_rows(sliced.rows) == collect_sorted_rows(expected_df)


def test_sparse_values_propagate_across_slices(events):
    is_rare = F.col("value") > 880
    rare_value = F.when(is_rare, F.col("value"))
    groups = OrderedGroups.of(events, ["key"], ["time"])
    window = Window.partitionBy("key").orderBy("time")
    cases = [
        (
            groups.with_columns(x=running_max(rare_value)),
            events.withColumn("x", F.max(rare_value).over(window)),
        ),
        (
            groups.with_columns(x=reverse_running_min(rare_value)),
            events.withColumn(
                "x", F.min(rare_value).over(window.orderBy(F.desc("time")))
            ),
        ),
        (
            groups.where(is_rare).with_columns(x=lead_value("time")),
            events.where(is_rare).withColumn("x", F.lead("time").over(window)),
        ),
    ]
    for sliced, expected_df in cases:
        assert collect_sorted_rows(sliced.rows) == collect_sorted_rows(expected_df)


def test_ties_share_rank_when_half_the_group_is_tied(events):
    expected_df = events.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_sorted_rows(
        OrderedGroups.of(events, ["key"], ["value"]).ranked("rank")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("column", ["value", "time"])
def test_medians_are_exact(events, column):
    groups = collect_sorted_rows(events.groupBy("key").agg(F.collect_list(column)))
    expected = [(key, statistics.median(values), len(values)) for key, values in groups]
    medians_df = OrderedGroups.of(events, ["key"], [column]).medians("median", "size")
    assert collect_sorted_rows(medians_df) == expected


def test_row_numbers_are_sequential_across_files(spark, events):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(events, ["key", "time"], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert [row[-1] for row in collect_sorted_rows(numbered_df)] == list(
        range(1, 6_002)
    )


def test_connected_components_span_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(100, 400), 300)
    hub_edges = [(2_000, leaf) for leaf in range(1_000, 1_200)]
    edges = [*zip(chain, chain[1:]), *hub_edges, (5, 7), (7, 5)]
    edges_df = create_small_dataframe(
        spark, map(sorted, edges), "low BIGINT, high BIGINT"
    )
    expected = [(7, 5), *[(node, 100) for node in range(101, 400)]]
    expected += [(node, 1_000) for node in [*range(1_001, 1_200), 2_000]]
    assert collect_sorted_rows(component_roots(edges_df)) == expected


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("keys", [0, 2, 5, 20])
def test_filter_by_batch_keys_is_exact_with_and_without_broadcast(
    spark, keys, broadcast_limit
):
    batch_df = spark.range(keys).unionAll(spark.range(keys))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        filtered_rows = collect_sorted_rows(
            joins.filter_by_batch_keys(spark.range(100), batch_df, "id")
        )
    assert filtered_rows == collect_sorted_rows(spark.range(keys))


def test_salted_lookup_distributes_hot_key_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000)
    skewed_df = spark.range(30_000).withColumn("key", key)
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe_conf):
        joined = joins.salted_lookup(skewed_df, lookup_df, "key")
        joined = joined.withColumn("task", F.spark_partition_id()).toArrow()
    columns = ["id", "key", "value"]
    assert collect_sorted_rows(joined, *columns) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left"), *columns
    )
    assert max(joined["task"].value_counts().field("counts").to_pylist()) < 30_000 / 4


def test_skew_join_splits_hot_key_when_aggregate_cannot_be_broadcast(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1_000)
    skewed_df = spark.range(200_000).select(key.alias("key"), F.md5(F.bin("id")))
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = skewed_df.join(
            joins.prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
        )
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
