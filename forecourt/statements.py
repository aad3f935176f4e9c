"""DuckDB reference queries that define each query's expected result independently of Spark.

They live in an `sql` directory next to the corresponding Spark code, and the tests compare the two.
A `{{name}}` placeholder expands to the statement of that name as a subquery.
"""

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """Load `<name>.sql` and expand its references to other statements."""
    (path,) = Path(__file__).parent.glob(f"**/sql/{name}.sql")
    return expand_statement_refs(path.read_text(encoding="utf-8"))


def expand_statement_refs(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
