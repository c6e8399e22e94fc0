"""Command-line entry point: ``python -m tapewright --help``."""

import sys

from tapewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
