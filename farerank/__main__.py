"""Entry point for ``python -m farerank`` and ``spark-submit``."""

import sys

from farerank.cli import main

if __name__ == "__main__":
    sys.exit(main())
