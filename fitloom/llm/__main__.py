"""Run a text job from the command line: ``python -m fitloom.llm JOB --data-dir DIR [options]``."""

from fitloom.__main__ import main
from fitloom.catalog import get_module_jobs
from fitloom.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
