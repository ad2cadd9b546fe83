"""Reference SQL (DuckDB dialect) stating what some queries return, for tests.

``tillroll/sql/<query>.sql`` holds the final SELECT of one query; shared
building blocks (the latest valid orders, the shop-day spine, ...) live in
``tillroll/sql/common/<name>.sql`` as one common table expression each. A
``-- needs: a, b`` first line names the blocks a file uses; they are placed,
with their own needs, in a WITH clause ahead of the query.
"""

from __future__ import annotations

from importlib import resources

SQL_FOLDER = resources.files("tillroll") / "sql"


def _parts(text: str) -> tuple[list[str], str]:
    lines = text.strip().splitlines()
    needs: list[str] = []
    while lines and lines[0].startswith("--"):
        head = lines.pop(0)
        if head.startswith("-- needs:"):
            needs += [n.strip() for n in head[len("-- needs:"):].split(",") if n.strip()]
    return needs, "\n".join(lines)


def _block(name: str) -> tuple[list[str], str]:
    return _parts((SQL_FOLDER / "common" / f"{name}.sql").read_text())


def compose(text: str) -> str:
    """Full SQL for a query file's text: its blocks in dependency order, then the body."""
    needs, body = _parts(text)
    ordered: list[str] = []

    def visit(name: str) -> None:
        if name in ordered:
            return
        for dep in _block(name)[0]:
            visit(dep)
        ordered.append(name)

    for name in needs:
        visit(name)
    if not ordered:
        return body if body.lstrip().upper().startswith(("SELECT", "WITH")) else f"WITH {body}"
    blocks = ",\n".join(_block(name)[1] for name in ordered)
    if body.lstrip().upper().startswith("SELECT"):
        return f"WITH {blocks}\n{body}"
    return f"WITH {blocks},\n{body}"


def reference_sql(name: str) -> str:
    return compose((SQL_FOLDER / f"{name}.sql").read_text())


def all_reference_sql() -> dict[str, str]:
    out = {}
    for item in sorted(SQL_FOLDER.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = compose(item.read_text())
    return out
