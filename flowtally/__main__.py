"""Entry point for ``python -m flowtally`` and ``spark-submit``."""

import sys

from flowtally.cli import main

sys.exit(main())
