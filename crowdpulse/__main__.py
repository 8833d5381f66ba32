"""Entry point for `python -m crowdpulse` and `spark-submit`."""

from crowdpulse.cli import main

if __name__ == "__main__":
    main()
