"""Command-line entry point for the corpus jobs and queries."""

from domicile import llm
from domicile.cli import main

if __name__ == "__main__":
    main(packages=[llm])
