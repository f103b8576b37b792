"""Entry point for ``python -m quotelens`` and ``spark-submit``."""

from quotelens.cli import main

if __name__ == "__main__":
    main()
