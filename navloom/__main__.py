"""Entry point for ``python -m navloom`` and ``spark-submit``."""

import sys

from navloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
