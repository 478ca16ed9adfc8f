"""CLI entry point for ``python -m couponworks`` and ``spark-submit``."""

import sys

from couponworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
