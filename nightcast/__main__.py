"""Entry point for ``python -m nightcast`` and ``spark-submit``."""

from nightcast.cli import main

if __name__ == "__main__":
    main()
