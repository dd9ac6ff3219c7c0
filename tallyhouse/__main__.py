"""Entry point for ``python -m tallyhouse`` and for spark-submit."""

from tallyhouse.cli import main

main()
