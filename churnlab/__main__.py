"""Entry point for ``python -m churnlab`` and ``spark-submit``."""

from churnlab.cli import main

if __name__ == "__main__":
    main()
