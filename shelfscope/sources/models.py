"""Save and load clustering models."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.model import ClusterModel
from shelfscope.schema import FEATURES
from shelfscope.sources.results import ResultStore
from shelfscope.sources.small import collect_bounded
from shelfscope.sources.tables import read_table

DEFAULT_MODEL = "k5"

# Centres are inlined as literals in query plans, so limit how many are loaded at once.
MAX_CENTRES = 1_000


def models_from_table(centres: DataFrame) -> dict[str, ClusterModel]:
    """Build models from a table with one row per centre, keyed by name in code point order."""
    selected = centres.select("model_name", "centre_no", *FEATURES)
    centres_by_model = defaultdict(dict)
    for name, centre_no, *coordinates in collect_bounded(
        selected, MAX_CENTRES, "saved centres"
    ):
        centres_by_model[name][centre_no] = coordinates
    return {
        name: ClusterModel(FEATURES, centres_by_model[name])
        for name in sorted(centres_by_model)
    }


def load_preset_model(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL
) -> ClusterModel:
    """Load a model from the ``preset_centres`` table, raising ``ValueError`` for an unknown name.

    If the table is empty, returns a model with no centres, which assigns no rows.
    """
    centres = read_table(spark, data_dir, "preset_centres")
    models = models_from_table(centres.filter(F.col("model_name") == name))
    if not models and not centres.isEmpty():
        raise ValueError(f"preset_centres holds no model named {name!r}")
    return models.get(name, ClusterModel(FEATURES, {}))


def save_model(model: ClusterModel, store: ResultStore) -> None:
    """Save a model's centres and feature order."""
    store.save_notes(model=model.to_dict())


def load_model(store: ResultStore) -> ClusterModel:
    """Load the most recently saved model from the store."""
    for version in store.versions():
        if "model" in version.notes:
            return ClusterModel.from_dict(version.notes["model"])
    raise FileNotFoundError(f"no model has been saved in {store.folder.path}")
