"""Entry point for `python -m macrofund` and spark-submit."""

import sys

from macrofund.cli import main

if __name__ == "__main__":
    sys.exit(main())
