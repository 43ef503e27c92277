"""Entry point for ``python -m rostersync`` and for ``spark-submit``."""

from rostersync.cli import main

if __name__ == "__main__":
    main()
