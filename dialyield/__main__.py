"""Entry point for ``python -m dialyield`` and ``spark-submit``."""

from dialyield.cli import main

if __name__ == "__main__":
    main()
