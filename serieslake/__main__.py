"""Entry point for ``python -m serieslake`` and for ``spark-submit``."""

from serieslake.cli import main

if __name__ == "__main__":
    main()
