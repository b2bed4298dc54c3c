"""Entry point for `python -m linkhealth` and `spark-submit`."""

import sys

from linkhealth.cli import main

if __name__ == "__main__":
    sys.exit(main())
