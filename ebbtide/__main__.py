"""Command-line entry point: ``python -m ebbtide --help``."""

import sys

from ebbtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
