"""Test the query plan properties that determine performance at scale."""

import re

import pytest

from shelfscope.operators.lookups import lookup_game
from shelfscope.operators.trend import compute_catalog_trend, build_trend_plot
from shelfscope.plans import (
    browsing,
    estimates,
    fitting,
    ingest,
    plotting,
    segments,
    trends,
    upkeep,
)
from shelfscope.schema import FEATURES, IDENTITY_COLUMNS
from shelfscope.sources.csv_records import parse_records
from shelfscope.sources.tables import read_table

# The JVM does not JIT-compile methods above this bytecode size, so they run about 10x slower.
JIT_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's query plan as text."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": 9999,
        }
    )

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, monkeypatch, plan_of):
    """Return a function that captures the plans of a job's checkpoints, then of its result."""
    plans, dataframe_class = [], type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def record_and_checkpoint(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    def explain(job, data_dir: str) -> str:
        result = job(spark, data_dir)
        return "".join(plans) + plan_of(result)

    monkeypatch.setattr(dataframe_class, "checkpoint", record_and_checkpoint)
    return explain


@pytest.mark.parametrize(
    "job",
    [
        ingest.export_file_audit,
        browsing.lookup_labels,
        browsing.lookup_as_of,
        browsing.catalog_column_profile,
        upkeep.price_history,
        trends.release_trend,
        trends.cluster_release_trends,
        trends.genre_yearly_series,
        trends.feature_pair_fits,
        segments.cluster_outliers,
        segments.cluster_top_tags,
        segments.cluster_migrations,
        segments.cluster_model_overlap,
        plotting.describe_cluster_points,
        plotting.games_at_points,
        estimates.approx_crowded_points,
    ],
)
def test_jobs_use_jit_compilable_codegen_and_only_equi_joins(
    spark, sample_dir, plan_of, job
):
    result = job(spark, sample_dir)
    assert not re.search("EvalPython|Cartesian|NestedLoop", plan_of(result))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(result, "codegen"))
    assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (trends.release_trend, {"release_date"}),
        (trends.publisher_release_trends, {"publisher", "release_date"}),
        (trends.yearly_price_and_reviews, {*FEATURES, "release_date"}),
        (segments.cluster_profiles, {*FEATURES}),
        (segments.cluster_model_overlap, {*FEATURES}),
        (segments.cluster_model_quality, {*FEATURES}),
        (fitting.kmeans_k_sweep, {*FEATURES}),
        (estimates.approx_feature_quantiles, {*FEATURES}),
        (estimates.approx_yearly_distinct, {"appid", "developer", "release_date"}),
        (plotting.point_index, {*IDENTITY_COLUMNS, *FEATURES}),
    ],
)
def test_jobs_scan_once_with_column_pruning(sample_dir, all_plans_of, job, columns):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", all_plans_of(job, sample_dir)
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_cluster_assignment_does_not_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(segments.assign_clusters(spark, sample_dir))


def test_trend_plot_fits_once_and_does_not_shuffle_series(
    spark, sample_dir, plan_of, all_plans_of
):
    def build_plot(spark, data_dir):
        return build_trend_plot(
            compute_catalog_trend(read_table(spark, data_dir, "games"))
        )

    assert "Window [regr_slope" not in all_plans_of(build_plot, sample_dir)
    assert "Exchange" not in plan_of(build_plot(spark, sample_dir))


def test_key_and_cluster_filters_are_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(appid,10)" in plan_of(
        lookup_game(read_table(spark, sample_dir, "games"), " 010")
    )
    members_plan = plan_of(segments.cluster_members(spark, sample_dir))
    assert re.search(r"PartitionFilters: \[[^]]*prediction#\d+ = 1", members_plan)


def test_partial_window_group_limit_runs_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(segments.cluster_representatives(spark, sample_dir))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*20, Partial", plan)


def test_dates_and_records_are_parsed_once_despite_filters(spark, sample_dir, plan_of):
    assert (
        plan_of(trends.release_trend_windowed(spark, sample_dir)).count("MMM d, yyyy")
        == 1
    )
    parsed_df = parse_records(read_table(spark, sample_dir, "export_records"))
    plan = plan_of(parsed_df.filter("status != 'header'"))
    assert plan.count("{21}") == plan.count("from_csv") == 1


def test_wide_aggregations_exclude_long_text_and_names(spark, sample_dir, plan_of):
    profile_plan = plan_of(browsing.catalog_column_profile(spark, sample_dir))
    assert profile_plan.rindex("Exchange") < profile_plan.index("sha2")
    assert "SortAggregate" not in plan_of(plotting.games_at_points(spark, sample_dir))


@pytest.mark.parametrize("job", [browsing.lookup_games, browsing.repeated_app_ids])
def test_bloom_filter_is_not_built_by_default(spark, sample_dir, plan_of, job):
    assert "_bucket" not in plan_of(job(spark, sample_dir))
