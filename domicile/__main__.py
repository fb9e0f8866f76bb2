"""Entry point for `python -m domicile` and spark-submit."""

from domicile.cli import main

if __name__ == "__main__":
    main()
