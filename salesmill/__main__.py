"""Entry point: run ``python -m salesmill <command>``, or pass this file to ``spark-submit``."""

from salesmill.cli import main

if __name__ == "__main__":
    main()
