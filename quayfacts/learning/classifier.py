"""Logistic regression on the examples built by ``features``, stored as a Spark ML pipeline."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.operators.unions import union_all
from quayfacts.scratch import materialize

# Feature hashing avoids a pass to index the targets, and handles null or unseen values.
HASHED_FEATURES = 2**12
MAX_ITERATIONS = 25
TOLERANCE = 1e-4
REGULARIZATION = 1e-3


def train(examples: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a model that predicts the probability of ``label`` from ``feature_cols``.

    Identical examples are first aggregated in one pass, so the solver iterates over weighted rows instead of
    every session. One example per class with null features is added as a prior. This keeps the model defined
    when there is no history yet, or when all examples have the same label.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    weighted_examples = materialize(
        union_all(examples, prior).groupBy(*feature_cols, "label").count()
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        regParam=REGULARIZATION,
        weightCol="count",
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's ``session_id``, ``outcome`` and predicted ``probability``."""
    probability = F.element_at(vector_to_array(F.col("probability")), 2)
    return model.transform(examples).select(
        "session_id", "outcome", probability.alias("probability")
    )
