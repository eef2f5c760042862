"""K-means as a standard MLlib model, for teams that deploy ``PipelineModel`` artifacts.

MLlib cannot initialize from given centers or train several models in one pass, and its result depends
on the partitioning. This library's jobs therefore use ``operators.kmeans``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from climasift.operators.centers import Centers
from climasift.operators.cleaning import drop_incomplete
from climasift.operators.sampling import SEED
from climasift.operators.scaling import assemble_vector

_VECTOR_COLUMN = "_features"


def fit_model(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = SEED,
    max_iterations: int = 20,
) -> PipelineModel:
    """Fit a ``VectorAssembler`` and ``KMeans`` pipeline on the complete rows."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=_VECTOR_COLUMN)
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=max_iterations,
        featuresCol=_VECTOR_COLUMN,
        predictionCol="cluster",
    )
    return Pipeline(stages=[assembler, kmeans]).fit(drop_incomplete(df, features))


def kmeans_predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Drop incomplete rows and add the predicted ``cluster`` column."""
    return model.transform(drop_incomplete(df, model.stages[0].getInputCols())).drop(
        _VECTOR_COLUMN
    )


def cluster_centers(model: PipelineModel) -> Centers:
    """Return the model's centers, in the units of its training data, for use with the rest of the library."""
    assembler, kmeans = model.stages
    return Centers.numbered(assembler.getInputCols(), kmeans.clusterCenters())


def silhouette(predictions_df: DataFrame, features: Sequence[str]) -> float:
    """Return the mean silhouette score using squared Euclidean distance. Requires at least two clusters."""
    evaluator = ClusteringEvaluator(featuresCol=_VECTOR_COLUMN, predictionCol="cluster")
    return evaluator.evaluate(
        assemble_vector(predictions_df, features, _VECTOR_COLUMN, on_invalid="skip")
    )
