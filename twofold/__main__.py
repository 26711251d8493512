"""CLI entry point for ``python -m twofold`` and ``spark-submit``."""

from twofold.cli import main

main()
