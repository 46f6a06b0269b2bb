"""CLI entry point for ``python -m rosterloom`` and ``spark-submit``."""

import sys

from rosterloom.cli import main

sys.exit(main())
