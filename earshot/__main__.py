"""CLI entry point for `python -m earshot` and `spark-submit`."""

from earshot.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
