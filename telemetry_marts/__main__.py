"""CLI entry point for ``python -m telemetry_marts`` and ``spark-submit``."""

import sys

from telemetry_marts.cli import main

if __name__ == "__main__":
    sys.exit(main())
