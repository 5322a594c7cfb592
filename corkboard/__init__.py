"""Ingest, archive, clean and analyse a feed of social-media posts ("pins") on Spark."""

__version__ = "0.1.0"
