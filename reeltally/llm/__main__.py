"""Entry point for running a single corpus job with ``python -m reeltally.llm`` or ``spark-submit``."""

from reeltally.cli import main
from reeltally.jobs import discover_jobs
from reeltally.llm import jobs

JOBS = discover_jobs(jobs)

if __name__ == "__main__":
    main(jobs=JOBS, summary="Jobs that prepare a corpus for training a language model.")
