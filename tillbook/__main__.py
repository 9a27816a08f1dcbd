"""Entry point for `python -m tillbook` and `spark-submit`."""

from tillbook.cli import main

if __name__ == "__main__":
    main()
