"""Entry point for ``python -m stormwarden``."""

from stormwarden.cli import main

if __name__ == "__main__":
    main()
