"""CLI entry point for ``python -m starload`` and spark-submit."""

from starload.cli import main

if __name__ == "__main__":
    main()
