"""Entry point for ``python -m coverloom`` and for ``spark-submit``."""

from coverloom.cli import main

main()
