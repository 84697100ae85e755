"""Reference SQL queries that define each job's expected output independently of Spark.

Each file is named after its job, lives in the adjacent ``sql`` directory, and targets DuckDB views
named after the input tables. A ``$name`` placeholder expands to another job's query.
"""

from importlib.resources import files
from string import Template


def load() -> dict[str, str]:
    """Load all reference queries with placeholders expanded, keyed by job name."""
    sql_dirs = (files("rimcast") / package / "sql" for package in ("jobs", "streaming"))
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }

    def render(name: str) -> str:
        template = Template(templates[name])
        return template.substitute(
            {ref: render(ref) for ref in template.get_identifiers()}
        )

    return {name: render(name) for name in sorted(templates)}
