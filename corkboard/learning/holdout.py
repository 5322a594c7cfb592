"""Train/holdout split and evaluation metrics for the holdout set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkboard.operators.ordering import with_preceding_sum

_RISK_BUCKETS = 10_000


def is_held_out() -> Column:
    """Flag 3/16 of pins as held out, hashing the ID so that a pin's rows stay in the same split."""
    return F.substring(F.md5("unique_id"), 1, 1).isin("0", "1", "2")


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows where ``predicted`` equals ``label``."""
    return predictions.agg(
        F.avg((F.col("label") == F.col("predicted")).cast("int"))
    ).first()[0]


def hit_rate(suggestions: DataFrame, pin_tags: DataFrame) -> float | None:
    """Return the fraction of tagged held-out pins with at least one correct tag suggestion."""
    hits_by_pin = (
        pin_tags.filter(is_held_out())
        .join(suggestions, ["unique_id", "tag"], "left")
        .groupBy("unique_id")
        .agg((F.count("place") > 0).cast("int").alias("hit"))
    )
    return hits_by_pin.agg(F.avg("hit")).first()[0]


def roc_auc(predictions: DataFrame) -> float | None:
    """Compute the exact area under the ROC curve, giving ties half weight.

    This is the probability that a ``failed`` row has a higher ``risk`` than a successful one.
    """
    counts_by_risk = predictions.groupBy("risk").agg(
        F.count_if("failed").cast("double").alias("failures"),
        F.count_if(~F.col("failed")).cast("double").alias("successes"),
    )
    risk_buckets = [F.floor(F.col("risk") * _RISK_BUCKETS)]
    successes = F.col("successes")
    cumulative_counts = with_preceding_sum(
        counts_by_risk, "safer", successes, keys=[], slices=risk_buckets, order="risk"
    )
    concordant_pairs = F.sum(F.col("failures") * (F.col("safer") + successes / 2))
    return cumulative_counts.agg(
        F.try_divide(concordant_pairs, F.sum("failures") * F.sum("successes"))
    ).first()[0]
