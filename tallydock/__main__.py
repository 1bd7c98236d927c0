"""Entry point for ``python -m tallydock`` and ``spark-submit``."""

import sys

from tallydock.cli import main

if __name__ == "__main__":
    sys.exit(main())
