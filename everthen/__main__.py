"""The entry point for `python -m everthen` and `spark-submit`."""

from everthen.cli import main

if __name__ == "__main__":
    main()
