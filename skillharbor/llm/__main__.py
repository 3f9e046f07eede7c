"""Run a corpus job: ``python -m skillharbor.llm JOB --source FOLDER``."""

from skillharbor.cli import main
from skillharbor.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
