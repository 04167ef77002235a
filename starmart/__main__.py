"""CLI entry point for `python -m starmart` and `spark-submit`."""

import sys

from starmart.cli import main

sys.exit(main())
