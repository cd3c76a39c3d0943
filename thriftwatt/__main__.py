"""`python -m thriftwatt`, and the script to hand to `spark-submit`."""

import sys

from thriftwatt.cli import main

sys.exit(main())
