"""Entry point for ``python -m tillstock`` and ``spark-submit``."""

from tillstock.cli import main

if __name__ == "__main__":
    main()
