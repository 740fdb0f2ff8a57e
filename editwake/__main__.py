"""Entry point for `python -m editwake` and for `spark-submit`."""

from editwake.cli import main

if __name__ == "__main__":
    main()
