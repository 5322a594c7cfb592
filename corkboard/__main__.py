"""CLI entry point: run ``python -m corkboard``, or pass this file to ``spark-submit``."""

from corkboard.cli import main

main()
