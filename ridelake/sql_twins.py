"""Plain DuckDB statements of what the queries compute, to check their results on data that fits one machine.

Each lies in a `sql` folder beside its query, is named after its result, and reads the raw tables as views. The
line `-- uses: a, b` lets a statement read the results of others. The form `x = a(table: b)` defines `x` as the
statement `a` run on `b` in place of `table`.
"""

from __future__ import annotations

import re
from pathlib import Path

LIBRARY_FOLDER = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_REBINDING_PATTERN = re.compile(r"(\w+) = (\w+)\((\w+): (\w+)\)")


def load_statements(*folders: Path) -> dict[str, str]:
    """Every statement under the folders, by default the library's, made self-contained."""
    files = [
        file
        for folder in folders or [LIBRARY_FOLDER]
        for file in sorted(folder.glob("**/sql/*.sql"))
    ]
    texts = {file.stem: file.read_text(encoding="utf-8") for file in files}
    return {name: _inline_dependencies(name, texts) for name in texts}


def _inline_dependencies(result: str, texts: dict[str, str]) -> str:
    steps: dict[str, str] = {}

    def add_needs_of(name: str) -> None:
        for line in _USES_PATTERN.findall(texts[name]):
            for use in line.split(", "):
                add(use)

    def add(use: str) -> None:
        if rebound := _REBINDING_PATTERN.fullmatch(use):
            alias, name, table, source = rebound.groups()
            add(source)
            add_needs_of(name)
            steps[alias] = f"WITH {table} AS (FROM {source}) FROM (\n{texts[name]})"
        elif use not in steps:
            add_needs_of(use)
            steps[use] = texts[use]

    add(result)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{text})" for name, text in steps.items())
        + f"\nSELECT * FROM {result}"
    )
