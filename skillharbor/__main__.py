"""Entry point for ``python -m skillharbor`` and ``spark-submit``."""

from skillharbor.cli import main

if __name__ == "__main__":
    main()
