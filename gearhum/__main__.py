"""Entry point for ``python -m gearhum`` and ``spark-submit``."""

from gearhum.cli import main

if __name__ == "__main__":
    main()
