"""`python -m thriftwatt.llm`, and the script to hand to `spark-submit`."""

import sys

from thriftwatt.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
