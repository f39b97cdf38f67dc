"""Persist trained models so that all later batches of a corpus are scored by the same model.

Models are serialized as plain JSON in a ``ResultStore`` version. Loading executes no stored code,
and the loaded model produces exactly the same scores as the original.
"""

from dataclasses import fields, is_dataclass
from typing import TypeVar

import numpy as np

from shelfscope.llm.boosted_trees import Forest
from shelfscope.llm.language_id import ByteNetwork
from shelfscope.llm.quality_classifier import NgramHasher, QualityClassifier
from shelfscope.sources.results import ResultStore

Model = TypeVar("Model", ByteNetwork, Forest, QualityClassifier)

_CLASSES_BY_NAME = {
    cls.__name__: cls for cls in (ByteNetwork, Forest, QualityClassifier, NgramHasher)
}


def save_model(store: ResultStore, model: Model) -> None:
    """Save a model to the store, superseding earlier models of the same class."""
    store.save_notes(**{type(model).__name__: _serialize(model)})


def load_model(store: ResultStore, model_class: type[Model]) -> Model:
    """Load the most recently saved model of the given class."""
    for version in store.versions():
        if model_class.__name__ in version.notes:
            return _deserialize(version.notes[model_class.__name__])
    raise FileNotFoundError(
        f"no {model_class.__name__} has been saved in {store.folder.path}"
    )


def _serialize(value: object) -> object:
    if is_dataclass(value):
        field_values = {
            field.name: getattr(value, field.name) for field in fields(value)
        }
        return {"class": type(value).__name__, "fields": _serialize(field_values)}
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    if isinstance(value, dict):
        return {name: _serialize(item) for name, item in value.items()}
    return value


def _deserialize(serialized: object) -> object:
    match serialized:
        case {"class": name, "fields": field_values}:
            return _CLASSES_BY_NAME[name](**_deserialize(field_values))
        case {"dtype": dtype, "shape": shape, "values": values}:
            return np.array(values, dtype).reshape(shape)
        case dict():
            return {name: _deserialize(item) for name, item in serialized.items()}
        case list():
            return tuple(serialized)
    return serialized
