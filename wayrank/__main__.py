"""CLI entry point for ``python -m wayrank`` and ``spark-submit``."""

import sys

from wayrank.cli import main

sys.exit(main())
