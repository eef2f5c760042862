"""Entry point for ``python -m climasift.llm`` and ``spark-submit``."""

from climasift.llm.cli import main

if __name__ == "__main__":
    main()
