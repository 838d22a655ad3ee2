"""The entry point for ``python -m claimhouse`` and spark-submit."""

from claimhouse.cli import main

if __name__ == "__main__":
    main()
