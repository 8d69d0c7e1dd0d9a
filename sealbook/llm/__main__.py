"""CLI entry point for corpus jobs: `python -m sealbook.llm JOB DATA_DIR [options]`."""

from sealbook.cli import main
from sealbook.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
