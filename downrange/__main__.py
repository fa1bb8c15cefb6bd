"""Entry point for ``python -m downrange`` and for ``spark-submit``."""

from downrange.cli import main

if __name__ == "__main__":
    main()
