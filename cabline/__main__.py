"""Runs the command line: ``python -m cabline --help``."""

import sys

from cabline.cli import main

if __name__ == "__main__":
    sys.exit(main())
