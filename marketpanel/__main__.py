"""Entry point for `python -m marketpanel` and `spark-submit`."""

import sys

from marketpanel.cli import main

sys.exit(main())
