"""CLI entry point for ``python -m hashpulse`` and ``spark-submit``."""

from hashpulse.cli import main

if __name__ == "__main__":
    main()
