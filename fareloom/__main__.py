"""Entry point for ``python -m fareloom`` and ``spark-submit``."""

import sys

from fareloom.cli import main

sys.exit(main())
