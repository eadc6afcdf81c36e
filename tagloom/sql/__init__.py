"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file in this folder is named for what it computes and reads the
input tables as views named after them (``tweet_lines``, ``user_totals``,
``hashtag_totals``, ``page_requests``). A file may use the result of another
file by its name; ``reference_sql`` adds those as common table expressions, in
dependency order. The test suite runs them with DuckDB and compares the Spark
jobs with the result.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def available() -> tuple[str, ...]:
    return tuple(sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")))


@cache
def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _uses(name: str) -> list[str]:
    body = re.sub(r"--[^\n]*", "", _text(name))
    return [n for n in available() if n != name and re.search(rf"(?<![\w.]){n}(?![\w])", body)]


def reference_sql(name: str) -> str:
    """The full statement for ``name``, with the results it builds on."""
    order: list[str] = []

    def visit(n: str, trail: tuple[str, ...]) -> None:
        if n in trail:
            raise ValueError("circular reference: " + " -> ".join(trail + (n,)))
        for dep in _uses(n):
            visit(dep, trail + (n,))
        if n not in order:
            order.append(n)

    visit(name, ())
    deps = order[:-1]
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{_text(name)}"
