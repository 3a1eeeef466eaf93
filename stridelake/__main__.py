"""CLI entry point. Run ``python -m stridelake``, or pass this file to ``spark-submit``."""

import sys

from stridelake.cli import main

sys.exit(main())
