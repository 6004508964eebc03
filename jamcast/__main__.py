"""CLI entry point for ``python -m jamcast`` and ``spark-submit jamcast/__main__.py``."""

from jamcast.cli import main

if __name__ == "__main__":
    main()
