"""Jobs that read stored tables and answer one question each.

Reference SQL for many jobs lives beside them in ``sql/<name>.sql``: a plain
DuckDB statement over the same tables, used to test the Spark plans.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL statement ``sql/<name>.sql``.

    A file may use the rows of another one, whose name stands there in braces.
    """
    text = (_SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda other: f"({reference_sql(other[1])})", text)
