"""Entry point for ``python -m cohortlake``; can also be passed to ``spark-submit``."""

import sys

from cohortlake.cli import main

sys.exit(main())
