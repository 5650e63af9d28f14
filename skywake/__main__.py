"""CLI entry point. Run as `python -m skywake`, or pass this file to spark-submit."""

from skywake.cli import main

if __name__ == "__main__":
    main()
