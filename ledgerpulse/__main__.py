"""Entry point for `python -m ledgerpulse` and `spark-submit`."""

from ledgerpulse.cli import main

if __name__ == "__main__":
    main()
