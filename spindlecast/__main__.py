"""CLI entry point for ``python -m spindlecast`` and ``spark-submit``."""

from spindlecast.cli import main

main()
