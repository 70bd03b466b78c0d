"""Entry point for `python -m railreach` and for `spark-submit`."""

import sys

from railreach.cli import main

if __name__ == "__main__":
    sys.exit(main())
