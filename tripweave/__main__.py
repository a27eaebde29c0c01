"""Entry point for ``python -m tripweave``."""

from tripweave.cli import main

if __name__ == "__main__":
    main()
