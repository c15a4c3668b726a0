import sys

from trackyard.cli import main
from trackyard.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
