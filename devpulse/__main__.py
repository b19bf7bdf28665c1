"""Entry point for ``python -m devpulse`` and ``spark-submit``."""

import sys

from devpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
