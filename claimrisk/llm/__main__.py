"""CLI entry point for the corpus queries: ``python -m claimrisk.llm QUERY DATA_DIR [--result FOLDER]``."""

from claimrisk import cli
from claimrisk.llm import queries
from claimrisk.plans.catalog import discover_jobs

if __name__ == "__main__":
    cli.main(
        offered=discover_jobs([queries]),
        description="Preparing text corpora for training language models.",
    )
