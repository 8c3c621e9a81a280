"""Entry point for ``python -m footfall`` and ``spark-submit``."""

from footfall.cli.commands import main

if __name__ == "__main__":
    main()
