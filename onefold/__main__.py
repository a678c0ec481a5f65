"""CLI entry point for ``python -m onefold`` and ``spark-submit``."""

from onefold.cli import main

main()
