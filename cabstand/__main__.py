"""Entry point of ``python -m cabstand``."""

import sys

from cabstand.cli import main

sys.exit(main())
