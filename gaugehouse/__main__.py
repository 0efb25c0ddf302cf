"""Run as ``python -m gaugehouse``, or pass this file to spark-submit."""

from gaugehouse.cli import main

if __name__ == "__main__":
    main()
