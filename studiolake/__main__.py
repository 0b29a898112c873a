"""CLI entry point for ``python -m studiolake`` and ``spark-submit``."""

import sys

from studiolake.cli import main

sys.exit(main())
