"""CLI entry point for ``python -m placewright``."""

import sys

from placewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
