"""Entry point for `python -m trackloom` and `spark-submit`."""

from trackloom.cli import main

if __name__ == "__main__":
    main()
