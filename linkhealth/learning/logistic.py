"""Logistic regression over named feature columns."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkhealth.sources.scratch import materialize

_REGULARISATION = 0.01

# Partial sums merge in nondeterministic order. Rounding hides floating-point noise between runs.
_SCORE_DECIMALS = 6


def fit(df: DataFrame, feature_cols: Sequence[str], label_col: str) -> PipelineModel:
    """Fit a model that predicts a boolean label from non-null numeric features.

    One all-zero example per class is added as a prior. This keeps the fit well-defined on a cold
    start, when the training data is empty or contains only one class.
    """
    prior_df = df.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in feature_cols),
        col("id").cast("double").alias("label")
    )
    train_df = df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(regParam=_REGULARISATION, family="binomial"),
    ]
    return Pipeline(stages=stages).fit(materialize(train_df.unionByName(prior_df)))


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias(output_col))
