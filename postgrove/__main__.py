"""Entry point for ``python -m postgrove`` and for ``spark-submit``."""

import sys

from postgrove.cli import main

sys.exit(main())
