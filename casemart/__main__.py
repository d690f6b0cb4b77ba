"""Entry point for ``python -m casemart`` and for ``spark-submit``."""

import sys

from casemart.command_line import main

sys.exit(main())
