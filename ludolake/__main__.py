"""CLI entry point for ``python -m ludolake`` and ``spark-submit``."""

import sys

from ludolake.cli import main

if __name__ == "__main__":
    sys.exit(main())
