"""CLI entry point. Run `python -m wearwatch` or pass this file to `spark-submit`."""

from wearwatch.cli import main

if __name__ == "__main__":
    main()
