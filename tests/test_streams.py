"""Test that streaming results are independent of batch boundaries and failure points."""

import random
import shutil
from collections.abc import Callable
from inspect import signature
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pytest

from shelfscope.model import ClusterModel
from shelfscope.operators.changes import get_active_apps
from shelfscope.plans.ingest_sql import LOADED_CATALOG, PARSED_RECORDS
from shelfscope.plans.stored_catalog import StoredCatalog
from shelfscope.schema import FEATURES
from shelfscope.sources.models import load_preset_model
from shelfscope.sources.tables import read_table, stream_table
from shelfscope.streaming import catalog, clusters, drift, results_sql, screens
from shelfscope.streaming.landing import start_landing
from shelfscope.streaming.running import get_stream_store
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.kmeans_laws import to_matrix, find_nearest_centres
from tests.support.stops import FAILURE_POINTS, stopped_at_save
from tests.support.tables import add_file, read_rows


class Stream(NamedTuple):
    """A streaming job, its source table, and the reference SQL for its expected result."""

    job: Callable
    table: str
    statement: str | None


APPEND_STREAMS = [
    Stream(catalog.stream_load_catalog, "export_records", results_sql.RECORD_OUTCOMES),
    Stream(screens.stream_describe_points, "hover_events", results_sql.HOVER_RESPONSES),
    Stream(
        clusters.stream_assign_clusters,
        "game_updates",
        results_sql.UPDATES_WITH_CLUSTER,
    ),
]
ORDER_DEPENDENT_STREAMS = [
    Stream(clusters.stream_cluster_moves, "game_updates", results_sql.CLUSTER_MOVES),
    Stream(drift.stream_kmeans, "game_updates", None),
]
VERSIONED_STREAMS = [
    Stream(catalog.stream_upsert_catalog, "game_updates", results_sql.UPSERTED_CATALOG),
    Stream(screens.stream_release_trend, "games", results_sql.CURRENT_TREND),
    Stream(screens.stream_cluster_sample, "games", results_sql.CURRENT_PLOT),
    Stream(
        clusters.stream_daily_cluster_activity,
        "game_updates",
        results_sql.DAILY_ACTIVITY,
    ),
    *ORDER_DEPENDENT_STREAMS,
]
STREAMS = APPEND_STREAMS + VERSIONED_STREAMS
STREAMS_WITH_MODEL = [
    stream for stream in STREAMS if "model_name" in signature(stream.job).parameters
]


def parametrize_streams(streams):
    return pytest.mark.parametrize(
        "stream", streams, ids=lambda stream: stream.job.__name__
    )


def compute_expected_drift_centres(data_dir: str) -> list[tuple]:
    """Compute the expected result of the monthly k-means updates in NumPy."""
    presets = [
        row
        for row in read_rows(data_dir, "preset_centres")
        if row["model_name"] == "k5"
    ]
    presets.sort(key=lambda row: row["centre_no"])
    updates = {
        (row["received_at"], row["update_id"]): row
        for row in read_rows(data_dir, "game_updates")
        if not row["removed"] and None not in [row[name] for name in FEATURES]
    }
    centres = to_matrix(presets)
    members_by_cluster = [[] for _ in presets]
    for _, keys in groupby(sorted(updates), key=lambda key: key[0].strftime("%Y-%m")):
        points = to_matrix([updates[key] for key in keys])
        for point, cluster in zip(points, find_nearest_centres(points, centres)):
            members_by_cluster[cluster].append(point)
        for i, members in enumerate(members_by_cluster):
            centres[i] = np.mean(members, axis=0) if members else centres[i]
    return [
        (row["centre_no"], len(members), *centre)
        for row, members, centre in zip(presets, members_by_cluster, centres)
    ]


def assert_final_result(stream: Stream, result, data_dir: str) -> None:
    if stream.statement:
        assert_matches_sql(result, data_dir, stream.statement)
    else:
        assert_same_rows(
            collect_sorted_rows(result), compute_expected_drift_centres(data_dir)
        )


def prepare_input_batches(
    stream: Stream, source_dir: str, data_dir: Path, parts: int
) -> list[list]:
    """Copy the static tables and split the streaming source table into input batches."""
    for name in {"games", "preset_centres"} - {stream.table}:
        add_file(data_dir, name, read_rows(source_dir, name))
    rows = read_rows(source_dir, stream.table)
    random.Random(1).shuffle(rows)
    boundaries = [len(rows) * i // parts for i in range(parts + 1)]
    batches = [rows[start:end][::-1] for start, end in zip(boundaries, boundaries[1:])]
    if stream.table in ("game_updates", "hover_events"):
        batches[-1] += batches[0]
    return batches


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash between the last write and its commit, so that Spark replays the batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@parametrize_streams(STREAMS)
def test_processes_backlog(spark, data_dir, settings, stream):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert_final_result(stream, stream.job(spark, data_dir), data_dir)


@parametrize_streams(STREAMS)
def test_results_are_exactly_once_across_restarts_and_replays(
    spark, awkward_dir, tmp_path, stream
):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for rows in prepare_input_batches(stream, awkward_dir, data_dir, parts=3):
        add_file(data_dir, stream.table, rows)
        result = stream.job(spark, str(data_dir), str(output_dir))
        assert_final_result(stream, result, str(data_dir))
        delete_last_commit(output_dir)
    assert_final_result(
        stream, stream.job(spark, str(data_dir), str(output_dir)), awkward_dir
    )


@pytest.mark.parametrize("moment", FAILURE_POINTS)
@parametrize_streams(VERSIONED_STREAMS)
def test_recovers_from_mid_batch_failure(spark, awkward_dir, tmp_path, stream, moment):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    first_batch, second_batch = prepare_input_batches(
        stream, awkward_dir, data_dir, parts=2
    )
    add_file(data_dir, stream.table, first_batch)
    stream.job(spark, str(data_dir), output_dir)
    add_file(data_dir, stream.table, second_batch)
    with stopped_at_save(moment):
        stream.job(spark, str(data_dir), output_dir)
    assert_final_result(
        stream, stream.job(spark, str(data_dir), output_dir), awkward_dir
    )


def test_running_streams_compact_batches_into_full_tables(spark, awkward_dir, tmp_path):
    data_dir = tmp_path / "in"
    upserts = str(tmp_path / "a")
    moves_dir = str(tmp_path / "b")
    batches = prepare_input_batches(
        ORDER_DEPENDENT_STREAMS[0], awkward_dir, data_dir, parts=5
    )
    add_file(data_dir, "game_updates", batches[0])
    updates_df = stream_table(spark, str(data_dir), "game_updates")
    games_df = read_table(spark, awkward_dir, "games")
    model = load_preset_model(spark, awkward_dir)
    options = {"trigger": {"processingTime": "0 seconds"}, "rewrite_every": 2}
    queries = [
        catalog.start_upserts(updates_df, games_df, upserts, **options),
        start_landing(updates_df, model, moves_dir, options["trigger"]),
    ]
    try:
        for rows in [*batches[1:], None]:
            for query in queries:
                query.processAllAvailable()
            moves_df = clusters.process_cluster_moves(
                spark, model, moves_dir, rewrite_every=2
            )
            if rows:
                add_file(data_dir, "game_updates", rows)
    finally:
        for query in queries:
            query.stop()

    upserts = get_stream_store(spark, upserts)
    assert len(upserts.versions_since("catalog")) == 2
    columns = run_sql(awkward_dir, results_sql.UPSERTED_CATALOG).column_names
    current_df = get_active_apps(StoredCatalog(upserts).current()).select(*columns)
    assert_matches_sql(current_df, awkward_dir, results_sql.UPSERTED_CATALOG)
    assert_matches_sql(moves_df, awkward_dir, results_sql.CLUSTER_MOVES)


def test_load_preserves_all_columns_and_raw_malformed_records(
    spark, awkward_dir, tmp_path
):
    catalog.stream_load_catalog(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        catalog.read_loaded_catalog(spark, str(tmp_path)), awkward_dir, LOADED_CATALOG
    )
    malformed_ids_sql = (
        f"SELECT record_id FROM ({PARSED_RECORDS}) WHERE status = 'malformed'"
    )
    expected_sql = f"FROM export_records WHERE record_id IN ({malformed_ids_sql})"
    assert_matches_sql(
        catalog.read_malformed_records(spark, str(tmp_path)), awkward_dir, expected_sql
    )


def test_stream_configures_state_store_without_changing_session_conf(
    spark, sample_dir, tmp_path
):
    original_conf = dict(spark.conf.getAll)
    query = screens.start_trend(stream_table(spark, sample_dir, "games"), str(tmp_path))
    assert spark.conf.getAll == original_conf
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 1
        and "rocksdbGetCount" in state_operator.customMetrics
    )


def test_in_order_updates_append_steps_with_periodic_compaction(
    spark, sample_dir, tmp_path
):
    rows = sorted(
        read_rows(sample_dir, "game_updates"), key=lambda row: row["received_at"]
    )
    model = load_preset_model(spark, sample_dir)
    output_dir = str(tmp_path / "out")
    step_counts = []
    for batch in np.array_split(rows, 4):
        add_file(tmp_path, "game_updates", [*batch, rows[0]])
        updates_df = stream_table(spark, str(tmp_path), "game_updates")
        start_landing(updates_df, model, output_dir).awaitTermination()
        moves_df = clusters.process_cluster_moves(
            spark, model, output_dir, rewrite_every=3
        )
        step_counts.append(
            len(get_stream_store(spark, output_dir).latest().notes["steps"])
        )
    assert step_counts == [1, 2, 1, 2]
    assert_matches_sql(moves_df, sample_dir, results_sql.CLUSTER_MOVES)


@parametrize_streams(ORDER_DEPENDENT_STREAMS)
def test_handles_late_updates_across_multiple_batches(
    spark, sample_dir, tmp_path, stream
):
    rows = sorted(
        read_rows(sample_dir, "game_updates"), key=lambda row: row["received_at"]
    )
    first, middle, last = map(list, np.array_split(rows, 3))
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    add_file(data_dir, "preset_centres", read_rows(sample_dir, "preset_centres"))
    for batch in (first, last):
        add_file(data_dir, "game_updates", batch)
        stream.job(spark, data_dir, output_dir)
    for batch in (middle[::2], middle[1::2]):
        add_file(data_dir, "game_updates", batch)
    updates_df = stream_table(spark, data_dir, "game_updates", batch_bytes=1)
    start_landing(
        updates_df, load_preset_model(spark, data_dir), output_dir
    ).awaitTermination()
    assert_final_result(stream, stream.job(spark, data_dir, output_dir), sample_dir)


@parametrize_streams(STREAMS_WITH_MODEL)
def test_rejects_unknown_or_changed_model(spark, awkward_dir, tmp_path, stream):
    with pytest.raises(ValueError, match="no model named 'K5'"):
        stream.job(spark, awkward_dir, str(tmp_path), model_name="K5")
    assert_final_result(
        stream, stream.job(spark, awkward_dir, str(tmp_path)), awkward_dir
    )
    with pytest.raises(ValueError, match="other centres"):
        stream.job(spark, awkward_dir, str(tmp_path), model_name="k2")


def test_rejects_model_without_centres(spark, awkward_dir, tmp_path):
    updates_df = stream_table(spark, awkward_dir, "game_updates")
    with pytest.raises(ValueError, match="no centres"):
        clusters.start_assignments(
            updates_df, ClusterModel(FEATURES, {}), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


@parametrize_streams(ORDER_DEPENDENT_STREAMS)
def test_fails_when_results_are_ahead_of_checkpoint(
    spark, awkward_dir, empty_dir, tmp_path, stream
):
    stream.job(spark, awkward_dir, str(tmp_path / "a"))
    metadata = get_stream_store(spark, str(tmp_path / "a")).latest().notes
    get_stream_store(spark, str(tmp_path / "b")).save_notes(**metadata)
    shutil.copytree(tmp_path / "a" / "table", tmp_path / "c" / "table")
    for dir_name in "bc":
        with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
            stream.job(spark, empty_dir, str(tmp_path / dir_name))


def test_splits_large_backlog_into_micro_batches(spark, awkward_dir, tmp_path):
    games_df = stream_table(spark, awkward_dir, "games", batch_bytes=1)
    model = load_preset_model(spark, awkward_dir)
    screens.start_cluster_plot(games_df, model, str(tmp_path)).awaitTermination()
    assert len(list(get_stream_store(spark, str(tmp_path)).versions())) == 3
    plot_df = screens.stream_cluster_sample(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(plot_df, awkward_dir, results_sql.CURRENT_PLOT)
