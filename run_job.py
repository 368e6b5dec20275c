"""Entry point for ``spark-submit``. Accepts the same arguments as ``python -m tillroll``."""

from tillroll.cli import main

if __name__ == "__main__":
    main()
