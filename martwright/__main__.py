"""CLI entry point for `python -m martwright` and `spark-submit martwright/__main__.py`."""

import sys

from martwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
