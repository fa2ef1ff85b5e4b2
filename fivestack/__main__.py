"""Entry point for ``python -m fivestack`` and for ``spark-submit``."""

import sys

from fivestack.cli import main

if __name__ == "__main__":
    sys.exit(main())
