"""CLI entry point. This file is also the application script for spark-submit."""

import sys

from coldlane.cli import main

if __name__ == "__main__":
    sys.exit(main())
