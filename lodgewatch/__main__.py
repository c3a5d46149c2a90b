"""``python -m lodgewatch ...`` runs the command-line entry."""

import sys

from lodgewatch.plans.cli import main

main(sys.argv[1:])
