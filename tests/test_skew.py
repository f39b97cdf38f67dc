"""Test operator correctness and task balance when one hot key holds a third of the rows."""

import random
from itertools import groupby

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfscope.operators import skew
from shelfscope.operators.changes import build_price_history
from shelfscope.operators.lloyd import fit_kmeans_stable
from shelfscope.operators.lookups import lookup_at_time
from shelfscope.operators.timelines import SlicedTimelines
from shelfscope.plans.browsing_sql import GAMES_AS_OF_LOOKUP
from shelfscope.plans.upkeep_sql import PRICE_PERIODS
from shelfscope.schema import FEATURES
from shelfscope.sources.small import create_local_dataframe
from shelfscope.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)

ROWS, TASKS = 30_000, 24


@pytest.fixture(autouse=True)
def as_on_large_data(settings):
    """Simulate large data: many shuffle partitions, no coalescing and no automatic broadcasts."""
    settings(
        {
            "spark.sql.shuffle.partitions": TASKS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def skewed(spark):
    return spark.range(ROWS).selectExpr("id", "if(id % 3 = 0, 0, id) as key", "0 as at")


def get_max_task_share(df) -> float:
    """Return the largest fraction of rows produced by a single task. Evaluates all columns."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts().max() / len(partition_ids)


def test_lookup_join_spreads_hot_key_across_tasks(spark, skewed):
    lookup_df = spark.range(0, ROWS, 2).selectExpr("id as key", "-id as value")
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], "id")
    baseline_df = skewed.join(lookup_df, "key", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(baseline_df)
    assert (
        get_max_task_share(joined_df) < 0.1 and get_max_task_share(baseline_df) > 1 / 3
    )


def test_running_max_spreads_hot_key_across_tasks_despite_tied_timestamps(skewed):
    events_df = (
        SlicedTimelines.of(skewed, "key", ["at", "id"])
        .with_max_before("last", F.col("id"))
        .events
    )
    expected = [(id, id - 3 if id and id % 3 == 0 else None) for id in range(ROWS)]
    assert collect_sorted_rows(events_df, "id", "last") == expected
    assert get_max_task_share(events_df) < 0.2


def test_running_max_carries_across_all_null_slices_including_null_key(spark):
    rng = random.Random(5)
    rows = sorted(
        (
            rng.choice([1, 2, 2, 2, 3, i]),
            i,
            rng.randrange(99) if rng.random() < 0.02 else None,
        )
        for i in range(1000)
    )
    expected = []
    for _, events in groupby(rows, key=lambda row: row[0]):
        previous_values = []
        for event in events:
            expected.append((*event, max(previous_values, default=None)))
            previous_values += [] if event[2] is None else [event[2]]
    events = create_local_dataframe(spark, rows, "key int, at int, value int").replace(
        2, None, "key"
    )
    actual_df = (
        SlicedTimelines.of(events, "key", ["at"])
        .with_max_before("before", F.col("value"))
        .events
    )
    assert_same_rows(collect_sorted_rows(actual_df.fillna(2, "key")), expected)


def test_top_n_is_correct_above_limit_pushdown_threshold(skewed):
    top_df = skew.top_n_per_group(skewed, ["key"], [F.desc("id")], 1500).where(
        "key = 0"
    )
    assert collect_sorted_rows(top_df, "position", "id") == [
        (rank, ROWS - 3 * rank) for rank in range(1, 1501)
    ]


@pytest.mark.parametrize(
    ("buckets", "most_kept"), [(skew.FILTER_BUCKETS, 110), (16, ROWS)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, buckets, most_kept
):
    monkeypatch.setattr(skew, "FILTER_BUCKETS", buckets)
    keys_df = spark.range(100).select(F.col("id").cast("int"))
    retained_ids = [
        id
        for (id,) in collect_sorted_rows(
            skew.prefilter(spark.range(ROWS), keys_df, "id")
        )
    ]
    assert retained_ids[:100] == list(range(100)) and len(retained_ids) <= most_kept


@pytest.mark.parametrize(("keys_per_bucket", "most_passed"), [(1, 0.001), (10, 0.08)])
def test_bloom_filter_stays_selective_with_many_keys_per_bucket(
    spark, monkeypatch, keys_per_bucket, most_passed
):
    monkeypatch.setattr(skew, "FILTER_BUCKETS", 256)
    num_keys = 256 * keys_per_bucket
    split_dfs = skew.split_by_bloom_filter(
        spark.range(num_keys + 50_000), spark.range(num_keys), "id"
    )
    candidate_ids, rejected_ids = ({row.id for row in df.collect()} for df in split_dfs)
    assert candidate_ids >= set(
        range(num_keys)
    ) and candidate_ids ^ rejected_ids == set(range(num_keys + 50_000))
    assert len(candidate_ids) - num_keys <= most_passed * 50_000


def test_lookup_join_broadcasts_only_up_to_row_threshold(spark, skewed, capsys):
    lookup_df = spark.range(9).toDF("key")
    for max_rows, expect_broadcast in (
        (skew.BROADCAST_ROWS, True),
        (skew.BROADCAST_ROWS + 1, False),
    ):
        skew.lookup_join(skewed, lookup_df, ["key"], "id", max_rows).explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast


def test_results_are_unchanged_when_task_retries_reorder_rows(spark, awkward_dir):
    def fail_once(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        for batch in batches:
            yield batch if is_first_attempt else batch[::-1]
        if is_first_attempt:
            raise RuntimeError("lost by the test")

    games_df, updates_df, lookups_df = (
        df.mapInArrow(fail_once, df.schema)
        for name in ("games", "game_updates", "game_lookups")
        for df in [read_table(spark, awkward_dir, name)]
    )
    assert_matches_sql(build_price_history(updates_df), awkward_dir, PRICE_PERIODS)
    as_of_df = lookup_at_time(lookups_df, games_df, updates_df, ["name", *FEATURES])
    assert_matches_sql(as_of_df, awkward_dir, GAMES_AS_OF_LOOKUP)
    baseline_model = fit_kmeans_stable(
        read_table(spark, awkward_dir, "games"), FEATURES, 3, 2
    )
    assert fit_kmeans_stable(games_df, FEATURES, 3, 2) == baseline_model
