"""CLI entry point for ``python -m hashpulse.llm`` and ``spark-submit``."""

from hashpulse.llm.commands import main

if __name__ == "__main__":
    main()
