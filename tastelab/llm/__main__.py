"""The command line of the corpus jobs: ``python -m tastelab.llm JOB DATA_DIR``."""

from tastelab.cli import main
from tastelab.llm import jobs

main(modules=[jobs])
