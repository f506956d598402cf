"""CLI entry point for ``python -m claimrisk`` and ``spark-submit claimrisk/__main__.py``."""

from claimrisk.cli import main

if __name__ == "__main__":
    main()
