"""Entry point for `python -m tripwake` and for spark-submit."""

from tripwake.cli import main

if __name__ == "__main__":
    main()
