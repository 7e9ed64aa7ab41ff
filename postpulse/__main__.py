"""Run with `python -m postpulse`, or pass this file to spark-submit."""

from postpulse.cli.main import main

if __name__ == "__main__":
    main()
