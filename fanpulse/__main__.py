"""Entry point for ``python -m fanpulse`` and ``spark-submit``."""

import sys

from fanpulse.cli import main

sys.exit(main())
