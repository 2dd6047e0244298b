"""Run the CLI with ``python -m txscore`` or ``spark-submit``."""

from txscore.cli import main

if __name__ == "__main__":
    main()
