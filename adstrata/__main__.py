"""CLI entry point. Run `python -m adstrata` or pass this file to `spark-submit`."""

from adstrata.cli import main

if __name__ == "__main__":
    main()
