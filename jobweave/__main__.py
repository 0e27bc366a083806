"""CLI entry point for `python -m jobweave`, also usable as the spark-submit application file."""

import sys

from jobweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
