"""CLI entry point for `python -m chronopanel` and `spark-submit`."""

from chronopanel.cli import main

if __name__ == "__main__":
    main()
