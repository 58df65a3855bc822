"""Entry point for `python -m gamekin` and `spark-submit`."""

import sys

from gamekin.cli import main

if __name__ == "__main__":
    sys.exit(main())
