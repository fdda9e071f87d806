"""CLI entry point for the corpus jobs: `python -m crisper.llm JOB FOLDER [options]`."""

import sys

from crisper.cli import main
from crisper.llm import jobs

sys.exit(main(modules=[jobs]))
