"""Command-line entry point for the corpus jobs: ``python -m tripweave.llm JOB FOLDER [options]``."""

from tripweave.cli import main
from tripweave.llm import jobs
from tripweave.plans import catalog

if __name__ == "__main__":
    main(offered=catalog.discover_jobs([jobs]))
