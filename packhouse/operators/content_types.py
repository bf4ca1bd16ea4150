"""Predict a content type for files delivered without one.

A naive Bayes classifier is trained on files delivered in typed folders. Its only features are
the words in the file name, the extension and the order of magnitude of the size; paths would
leak the label. Feature hashing keeps the model size independent of the training set size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    col,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from packhouse.functions.names import stem
from packhouse.rules import CONTENT_TYPES, DEFAULT_CONTENT_TYPE

_N_FEATURES = 1 << 15
_SMOOTHING = 0.05


class DatasetSplit(NamedTuple):
    """Training examples, and the unseen (holdout and untyped) examples to predict."""

    training: DataFrame
    unseen: DataFrame


def split_examples(origins: DataFrame, hold_out_one_in: int = 5) -> DatasetSplit:
    """Build examples (``id``, ``role``, ``actual``, ``terms``), holding out some typed origins."""
    is_typed = col("ctype").isin(*CONTENT_TYPES)
    role = (
        when(~is_typed, "untyped")
        .when(col("id") % hold_out_one_in == 0, "holdout")
        .otherwise("training")
    )
    name_terms = regexp_extract_all(lower(stem("fname")), lit(r"[\p{L}\p{M}]+"), 0)
    metadata_terms = array(
        concat_ws("=", lit("ext"), lower("fmeta.ext")),
        concat_ws("=", lit("size"), length(F.bin("fmeta.size")).cast("string")),
    )
    examples = origins.filter(is_typed | (col("ctype") == DEFAULT_CONTENT_TYPE)).select(
        "id",
        role.alias("role"),
        when(is_typed, col("ctype")).alias("actual"),
        array_union(name_terms, metadata_terms).alias("terms"),
    )
    return DatasetSplit(
        examples.filter("role = 'training'"), examples.filter("role != 'training'")
    )


def fit_content_types(training: DataFrame) -> PipelineModel | None:
    """Train the classifier, or return ``None`` if the training set is empty."""
    labels = sorted(
        row.actual for row in training.select("actual").distinct().collect()
    )
    if not labels:
        return None
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="features", numFeatures=_N_FEATURES),
            NaiveBayes(smoothing=_SMOOTHING),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
        ]
    )
    label = array_position(lit(labels), col("actual")) - 1
    return pipeline.fit(training.withColumn("label", label))


def predict_content_types(
    model: PipelineModel | None, examples: DataFrame
) -> DataFrame:
    """Return the ``predicted`` type and ``confidence`` for each example.

    Without a model, fall back to the first content type with chance-level confidence.
    """
    if model is None:
        predicted = lit(CONTENT_TYPES[0])
        confidence = lit(1 / len(CONTENT_TYPES))
    else:
        examples = model.transform(examples)
        predicted = col("predicted")
        confidence = array_max(vector_to_array("probability"))
    return examples.select(
        "id",
        "role",
        "actual",
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the size of the holdout set and the accuracy on it."""
    return predictions.filter("role = 'holdout'").selectExpr(
        "count(*) AS n_holdout", "avg(int(predicted = actual)) AS accuracy"
    )
