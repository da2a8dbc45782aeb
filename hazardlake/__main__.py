"""``python -m hazardlake``: see :mod:`hazardlake.cli`."""

import sys

from hazardlake.cli import main

sys.exit(main())
