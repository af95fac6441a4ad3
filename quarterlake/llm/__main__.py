"""CLI entry point for the corpus jobs: ``python -m quarterlake.llm JOB DATA_DIR [options]``."""

from quarterlake.cli import main
from quarterlake.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
