"""Entry point for ``python -m lendspark`` and ``spark-submit``."""

from lendspark.cli import main

if __name__ == "__main__":
    main()
