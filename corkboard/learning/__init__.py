"""Machine learning models trained on pin data."""
