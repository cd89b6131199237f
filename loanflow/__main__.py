"""CLI entry point. Run with `python -m loanflow`, or pass this file to spark-submit."""

from loanflow.cli import main

main()
