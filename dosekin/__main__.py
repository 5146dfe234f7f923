"""Entry point for ``python -m dosekin`` and ``spark-submit``."""

import sys

from dosekin.cli import main

if __name__ == "__main__":
    sys.exit(main())
