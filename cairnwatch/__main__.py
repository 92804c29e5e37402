"""Entry point for ``python -m cairnwatch`` and ``spark-submit``."""

from cairnwatch.cli import main

if __name__ == "__main__":
    main()
