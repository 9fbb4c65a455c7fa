"""``python -m clickflow``: see :mod:`clickflow.cli`."""

import sys

from clickflow.cli import main

sys.exit(main())
