"""The command line for the corpus jobs: ``python -m quayfacts.llm JOB --source-dir FOLDER``."""

from quayfacts.catalog import discover_jobs
from quayfacts.cli import main
from quayfacts.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
