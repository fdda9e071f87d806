"""CLI entry point for `python -m crisper` and `spark-submit`."""

import sys

from crisper.cli import main

sys.exit(main())
