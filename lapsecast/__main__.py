"""Command-line entry point: ``python -m lapsecast --help``."""

from lapsecast.cli import main

if __name__ == "__main__":
    main()
