"""CLI entry point for `python -m halfstar` and `spark-submit`."""

from halfstar.cli import main

main()
