"""Entry point for `python -m keepsight` and spark-submit."""

import sys

from keepsight.cli import main

sys.exit(main())
