"""Entry point for ``python -m gaugebook`` and application file for ``spark-submit``."""

import sys

from gaugebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
