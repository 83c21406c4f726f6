"""Reference SQL for every job whose output can be specified exactly.

The queries live in ``sql`` directories next to the jobs. They target DuckDB and favor clarity over
performance. Jobs never run them; the tests use them to validate job output.
"""

import re
from functools import cache
from importlib import resources


@cache
def load_sql_files() -> dict[str, str]:
    """Return the text of each reference query, keyed by file name without the extension."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("quayfacts.plans", "quayfacts.streaming")
        for file in (resources.files(package) / "sql").iterdir()
    }


def build_query(name: str) -> str:
    """Build a job's reference query as a single statement over views named after the exported tables.

    Dependencies declared in lines like ``-- uses: a, b`` are prepended as CTEs. With ``a as t``,
    subsequent queries read ``a`` in place of the exported table ``t``.
    """
    sql = load_sql_files()[name]
    directives = re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
    dependencies = [
        dep.split(" as ") for directive in directives for dep in directive.split(", ")
    ]
    ctes = ",\n".join(f"{dep[-1]} AS (\n{build_query(dep[0])})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql
