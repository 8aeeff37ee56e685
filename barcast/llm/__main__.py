"""CLI entry point for the text jobs: `python -m barcast.llm <job> --argument value ...`."""

from barcast.cli import main
from barcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
