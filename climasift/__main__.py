"""Entry point for ``python -m climasift`` and for ``spark-submit``."""

from climasift.cli import main

if __name__ == "__main__":
    main()
