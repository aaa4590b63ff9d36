"""Entry point for `python -m taplake`."""

import sys

from taplake.cli import main

if __name__ == "__main__":
    sys.exit(main())
