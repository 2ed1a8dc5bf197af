"""Run a corpus job: ``python -m tabwarden.llm JOB --data-dir FOLDER [options]``."""

import sys

from tabwarden.cli import main
from tabwarden.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
