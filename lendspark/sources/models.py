"""Save and load rate models. The MLlib pipeline directory is committed together with its metadata."""

import logging
import re
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from lendspark.operators.features import FEATURES
from lendspark.operators.model import RateModel, TreeSettings
from lendspark.sources.store import Store
from lendspark.sources.tree_files import read_trees
from lendspark.workspace import distribute_library

MODEL_ARTIFACT_NAME = "model"

log = logging.getLogger(__name__)


def save_model(store: Store, model: RateModel | None) -> None:
    """Replace the store's model, or drop it if ``model`` is None (no training rows). Call inside a transaction."""
    if model is None:
        store.drop(MODEL_ARTIFACT_NAME)
        return
    store.write_files(MODEL_ARTIFACT_NAME, model.pipeline.save)
    log.info("saving a model of %s in %s", model.label, store.root)
    store.notes[MODEL_ARTIFACT_NAME] = {
        "label": model.label,
        "features": list(FEATURES),
        "settings": asdict(model.settings),
        "train_rows": model.train_rows,
        "train_means": model.train_means,
    }


def resolve_model_store(spark: SparkSession, path: str) -> Store:
    """Return the store for a path, which may be the store root or a model directory as reported by a job."""
    parent_store = Store(
        spark, re.sub(rf"/{MODEL_ARTIFACT_NAME}/[0-9]+-[0-9a-f]{{8}}/?\Z", "", path)
    )
    return parent_store if parent_store.revision else Store(spark, path)


def load_model(store: Store, label: str | None = None) -> RateModel | None:
    """Load the store's model from storage, or return None if it has none. Raise on a feature or label mismatch."""
    if MODEL_ARTIFACT_NAME not in store:
        return None
    metadata = store.notes[MODEL_ARTIFACT_NAME]
    if metadata["features"] != list(FEATURES) or label not in (None, metadata["label"]):
        actual = f"{metadata['label']} from {metadata['features']}"
        expected = f"{label or metadata['label']} from {list(FEATURES)}"
        raise ValueError(f"the model in {store.root} predicts {actual}, not {expected}")
    pipeline = PipelineModel.load(store.path(MODEL_ARTIFACT_NAME))
    *preprocessing_stages, ensemble = pipeline.stages
    trees = read_trees(
        store.spark,
        f"{store.path(MODEL_ARTIFACT_NAME)}/stages/{len(preprocessing_stages)}_{ensemble.uid}",
    )
    # A streaming query scores in its own session, and files first distributed from there are not visible to other sessions.
    distribute_library(store.spark)
    settings = TreeSettings(**metadata["settings"])
    return RateModel(
        pipeline,
        metadata["label"],
        settings,
        metadata["train_rows"],
        metadata["train_means"],
        trees,
    )
