"""CLI entry point for ``python -m creektally`` and spark-submit."""

import sys

from creektally.cli import main

if __name__ == "__main__":
    sys.exit(main())
