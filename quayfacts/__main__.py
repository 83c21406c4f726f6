"""Entry point for ``python -m quayfacts`` and ``spark-submit``."""

from quayfacts.cli import main

if __name__ == "__main__":
    main()
