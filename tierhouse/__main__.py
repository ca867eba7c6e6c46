"""CLI entry point for ``python -m tierhouse`` and ``spark-submit``."""

from tierhouse.cli import main

if __name__ == "__main__":
    main()
