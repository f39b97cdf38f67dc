"""Tests for job directories, model persistence and row limits when collecting to the driver."""

from types import SimpleNamespace

import pytest

from shelfscope.model import ClusterModel
from shelfscope.sources.models import load_model, save_model
from shelfscope.sources.results import ResultStore
from shelfscope.sources.small import collect_bounded
from shelfscope.workspace import (
    CHECKPOINT_DIR_KEY,
    resolve_job_folder,
    get_shared_folder,
)


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_job_folder_defaults_to_unique_path_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    first_path = resolve_job_folder(session, "job")
    second_path = resolve_job_folder(session, "job")
    assert first_path != second_path and first_path.startswith("hdfs:///shared/job-")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"
    assert resolve_job_folder(session, "job", "hdfs:///mine") == "hdfs:///mine"


def test_checkpoint_dir_is_required_outside_local_mode():
    local_session = make_fake_session("local[8]", {})
    assert get_shared_folder(local_session) == get_shared_folder(local_session)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_fake_session("yarn", {}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_model_round_trips_without_precision_loss(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(store)
    model = ClusterModel(("ccu", "price"), {10: (0.1 + 0.2, -1e300), 2: (1 / 3, 0)})
    save_model(model, store)
    assert load_model(store) == model and list(load_model(store).centres) == [2, 10]
