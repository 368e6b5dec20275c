"""Entry point for ``python -m tillroll``."""

from tillroll.cli import main

if __name__ == "__main__":
    main()
