"""CLI entry point for `python -m changescore` and `spark-submit`."""

from changescore.cli import main

main()
