"""CLI entry point for `python -m slicehouse` and `spark-submit`."""

from slicehouse.cli.main import main

if __name__ == "__main__":
    main()
