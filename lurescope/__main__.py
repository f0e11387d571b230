"""CLI entry point for ``python -m lurescope`` and ``spark-submit``."""

from lurescope.cli import main

if __name__ == "__main__":
    main()
