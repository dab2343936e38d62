"""Reference SQL specifications for queries with an exactly defined result.

Each specification is stored in the ``sql`` directory of its query's package. It defines the expected result in DuckDB
SQL over views named after the input tables, and is written for clarity rather than scale. Tests validate the Spark
jobs against it. A ``$name`` placeholder expands to the specification with that name.
"""

from pathlib import Path
from string import Template


def list_specifications() -> list[str]:
    """List all specification names, including fragments used only by other specifications."""
    return sorted(_files())


def load_specification(name: str) -> str:
    """Load a specification as a self-contained SQL statement, expanding placeholders recursively."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{load_specification(ref)})" for ref in template.get_identifiers()}
    )


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
