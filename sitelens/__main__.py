"""CLI entry point: run ``python -m sitelens`` or pass this file to spark-submit."""

from sitelens.cli import main

if __name__ == "__main__":
    main()
