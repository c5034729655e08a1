"""CLI entry point for ``python -m spotwatt`` and ``spark-submit spotwatt/__main__.py``."""

from spotwatt.cli import main

if __name__ == "__main__":
    main()
