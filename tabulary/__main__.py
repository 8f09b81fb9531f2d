"""Entry point for ``python -m tabulary``."""

import sys

from tabulary.cli import main

sys.exit(main())
