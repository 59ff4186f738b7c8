"""Entry point for ``python -m feedgate`` and for ``spark-submit``."""

from feedgate.cli import main

if __name__ == "__main__":
    main()
