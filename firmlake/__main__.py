"""Entry point for ``python -m firmlake`` and for spark-submit."""

from firmlake.cli import main

if __name__ == "__main__":
    main()
