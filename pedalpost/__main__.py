"""CLI entry point for ``python -m pedalpost`` and ``spark-submit``."""

from pedalpost.cli import main

if __name__ == "__main__":
    main()
