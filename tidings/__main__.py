"""CLI entry point for ``python -m tidings`` and ``spark-submit``."""

from tidings.cli import main

if __name__ == "__main__":
    main()
