"""The entry point for ``python -m wayfold`` and for spark-submit."""

from wayfold.cli import main

if __name__ == "__main__":
    main()
