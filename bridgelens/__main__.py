"""CLI entry point for `python -m bridgelens` and spark-submit."""

import sys

from bridgelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
