"""Entry point for ``python -m reelrank`` and for ``spark-submit``."""

import sys

from reelrank.cli import main

sys.exit(main())
