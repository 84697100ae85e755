"""CLI entry point: ``python -m rimcast.llm QUERY --data DIR --output DIR``."""

from collections.abc import Sequence

from rimcast import cli
from rimcast.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query from ``queries`` and write its result to the output directory."""
    cli.main(argv, cli.find_jobs_in_modules([queries]))


if __name__ == "__main__":
    main()
