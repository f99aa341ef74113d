"""CLI entry point for ``python -m offerscore`` and ``spark-submit``."""

from offerscore.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
