"""Predict image download failures, to identify unreliable hosts and plan retries."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.functions.text import normalize_label
from corkboard.learning.holdout import is_held_out
from corkboard.operators.cleaning import cleaned
from corkboard.workspace import materialize

# L2 regularization strength as an equivalent row count, so its effect shrinks as the data grows.
_PRIOR_ROWS = 10


def predict_failures(pins: DataFrame, model_weights: int = 1 << 14) -> DataFrame:
    """Return (index, unique_id, failed, risk) for held-out rows and rows with no known outcome.

    The model is a logistic regression on host, media type, category and the order of magnitude of
    the follower count. It trains on count-weighted feature combinations instead of individual rows.
    """
    feature_columns = _build_feature_columns()
    features = pins.filter(F.col("unique_id").isNotNull()).select(
        "index",
        "unique_id",
        (~cleaned("downloaded")).alias("failed"),
        *(
            F.coalesce(value, F.lit("")).alias(name)
            for name, value in feature_columns.items()
        ),
    )
    is_training = F.col("failed").isNotNull() & ~is_held_out()
    label = F.col("failed").cast("int").alias("label")
    training_counts = materialize(
        features.filter(is_training).groupBy(*feature_columns, label).count()
    )
    failures, total = training_counts.agg(
        F.sum(F.col("label") * F.col("count")), F.sum("count")
    ).first()
    columns = ["index", "unique_id", "failed"]
    if not failures or failures == total:
        smoothed_rate = ((failures or 0) + 1) / ((total or 0) + 2)
        return features.filter(~is_training).select(
            *columns, F.lit(smoothed_rate).alias("risk")
        )

    hasher = FeatureHasher(
        numFeatures=model_weights, inputCols=list(feature_columns), outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_PRIOR_ROWS / total, standardization=False, tol=1e-4
    )
    model = regression.fit(hasher.transform(training_counts))
    predictions = model.transform(hasher.transform(features.filter(~is_training)))
    return predictions.select(
        *columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def _build_feature_columns() -> dict[str, Column]:
    return {
        "host": F.lower(F.regexp_extract("image_src", r"\Ahttps?://([^/?#]*)", 1)),
        "media": normalize_label(F.col("is_image_or_video")),
        "subject": normalize_label(F.col("category")),
        "audience": F.floor(F.log10(cleaned("follower_count"))).cast("string"),
    }
