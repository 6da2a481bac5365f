"""Persist fitted models to cluster storage so they can be reused on later crawls without retraining.

Models are stored as small JSON files, so loading never executes code. Each save adds a version and keeps earlier ones.
"""

import json
from typing import Any

import numpy as np

from nightcast.llm.extraction import Extractor
from nightcast.llm.language import LanguageModel
from nightcast.llm.quality import QualityModel
from nightcast.llm.randomness import RandomnessModel
from nightcast.storage.commits import iter_commits, new_commit
from nightcast.storage.files import Folder

Model = Extractor | LanguageModel | QualityModel | RandomnessModel

_MODEL_FILENAME = "model.json"


def save_model(model: Model, model_dir: Folder) -> None:
    """Save ``model`` as the latest version in ``model_dir``. If the save fails, the previous version stays current."""
    payload = {"kind": type(model).__name__, "fields": vars(model)}
    with new_commit(model_dir, "save") as version:
        version.write_text(
            _MODEL_FILENAME, json.dumps(payload, default=_described_array)
        )


def load_model[Kind: Model](model_class: type[Kind], model_dir: Folder) -> Kind:
    """Load the latest model in ``model_dir``, which must be a ``model_class``. The round trip is lossless."""
    version = next(iter_commits(model_dir), None)
    if version is None:
        raise FileNotFoundError(f"{model_dir.path} holds no model")
    payload = json.loads(
        version.read_text(_MODEL_FILENAME), object_hook=_restored_array
    )
    if payload["kind"] != model_class.__name__:
        raise TypeError(
            f"{model_dir.path} holds a {payload['kind']}, not a {model_class.__name__}"
        )
    fields = payload["fields"].items()
    return model_class(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields
        }
    )


def _described_array(values: np.ndarray) -> dict:
    return {"dtype": values.dtype.name, "values": values.tolist()}


def _restored_array(members: dict) -> Any:
    return (
        np.array(members["values"], members["dtype"])
        if members.keys() == {"dtype", "values"}
        else members
    )
