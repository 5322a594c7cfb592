"""Model predictions for the source pins. Each supervised model prints its holdout metric."""

from pyspark.sql import DataFrame, SparkSession

from corkboard.learning import categories, downloads, holdout, tag_suggestions, themes
from corkboard.plans.tags import explode_pin_tags
from corkboard.sources import dataset
from corkboard.workspace import materialize


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from text features for each held-out or unlabeled row."""
    predictions = materialize(
        categories.predict_categories(dataset.source_pins(spark, data_dir))
    )
    _print_holdout_metric("accuracy", holdout.accuracy(predictions))
    return predictions


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three tags for each held-out or untagged pin."""
    pins = dataset.source_pins(spark, data_dir)
    suggestions = materialize(tag_suggestions.suggest(pins))
    _print_holdout_metric(
        "hit rate", holdout.hit_rate(suggestions, explode_pin_tags(pins))
    )
    return suggestions


def predict_download_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of download failure for each held-out or unlabeled row."""
    predictions = materialize(
        downloads.predict_failures(dataset.source_pins(spark, data_dir))
    )
    _print_holdout_metric("area under the ROC curve", holdout.roc_auc(predictions))
    return predictions


def discover_pin_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pin a theme within its category, with the theme's size and top terms."""
    return themes.discover_themes(dataset.source_pins(spark, data_dir))


def _print_holdout_metric(metric_name: str, value: float | None) -> None:
    print(
        f"Held-out {metric_name}: {'nothing to measure' if value is None else f'{value:.3f}'}"
    )
