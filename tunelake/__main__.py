"""Entry point for ``python -m tunelake`` and ``spark-submit``."""

from tunelake.cli import main

if __name__ == "__main__":
    main()
