"""Entry point for running the package with ``python -m`` or spark-submit."""

import sys

from practice_marts.cli import main

if __name__ == "__main__":
    sys.exit(main())
