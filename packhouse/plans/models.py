"""Jobs that train the models used by later intake runs and persist them in the workspace."""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from packhouse.operators import arrivals, content_types
from packhouse.plans.workspace import Workspace
from packhouse.runtime import run_concurrently, materialize

log = logging.getLogger(__name__)

_CONTENT_TYPE_MODEL_TABLE = (
    "content_type_model",
    "n_holdout bigint, accuracy double, folder string",
)
_SIZE_MODEL_TABLE = ("size_model", "ext string, n_events bigint, m double, d double")


def train_content_type_model(workspace: Workspace) -> DataFrame:
    """Train and save the classifier, and return predictions for holdout and unlabeled origins.

    The model path and holdout accuracy are recorded in the ``content_type_model`` table.
    """
    splits = content_types.split_examples(workspace.origins.read())
    model = content_types.fit_content_types(splits.training)
    predictions, model_path = run_concurrently(
        workspace.spark,
        lambda: materialize(content_types.predict_content_types(model, splits.unseen)),
        lambda: None if model is None else _save_model(workspace, model),
    )
    metrics = content_types.holdout_accuracy(predictions).withColumn(
        "folder", lit(model_path)
    )
    metadata = workspace.table(*_CONTENT_TYPE_MODEL_TABLE).replace(metrics).first()
    log.info(
        "content types: accuracy %s on %d held-out origins",
        metadata.accuracy,
        metadata.n_holdout,
    )
    return predictions


def load_content_type_model(workspace: Workspace) -> PipelineModel | None:
    """Load the latest classifier saved by ``train_content_type_model``, if any."""
    metadata = workspace.table(*_CONTENT_TYPE_MODEL_TABLE).read().first()
    return PipelineModel.load(metadata.folder) if metadata and metadata.folder else None


def train_size_outlier_model(workspace: Workspace, events: DataFrame) -> DataFrame:
    """Fit and save the per-extension size model, and return the outlier events."""
    sizes = materialize(arrivals.upload_sizes(events))
    model = workspace.table(*_SIZE_MODEL_TABLE).replace(arrivals.fit_size_model(sizes))
    return arrivals.find_size_outliers(sizes, model)


def load_size_model(workspace: Workspace) -> DataFrame:
    """Load the latest ``train_size_outlier_model`` fit, for ``arrivals.find_size_outliers``."""
    return workspace.table(*_SIZE_MODEL_TABLE).read()


def _save_model(workspace: Workspace, model: PipelineModel) -> str:
    model_path = workspace.folder(f"models/content_type-{uuid.uuid4().hex}")
    model.save(model_path)
    return model_path
