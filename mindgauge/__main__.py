"""Entry point for `python -m mindgauge` and for `spark-submit`."""

from mindgauge.cli import main

if __name__ == "__main__":
    main()
