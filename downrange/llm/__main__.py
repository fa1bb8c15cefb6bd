"""Run a corpus job from the command line: ``python -m downrange.llm JOB INPUT_DIR [options]``."""

from downrange.cli import main
from downrange.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
