"""Entry point for ``python -m profitloom`` and for ``spark-submit``."""

import sys

from profitloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
