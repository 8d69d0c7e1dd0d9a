"""Entry point for `python -m sealbook` and for spark-submit."""

from sealbook.cli import main

if __name__ == "__main__":
    main()
