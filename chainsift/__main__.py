"""Entry point for `python -m chainsift` and `spark-submit`."""

import sys

from chainsift.cli import main

sys.exit(main())
