"""Run a corpus job from the command line."""

from tallyhouse.cli import main
from tallyhouse.llm.jobs import JOBS

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS))
