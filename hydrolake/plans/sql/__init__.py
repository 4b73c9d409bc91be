"""Reference SQL (DuckDB dialect) stating what each query returns.

These statements are written independently of the Spark code and run over
the raw input tables registered as views under their own names; the tests
compare each Spark query with its statement.

A file may begin with ``-- needs: a, b``: shared common table expressions
(``parsed_landing``, ``settled_full``, ...) that :func:`reference_sql`
prepends, so every returned statement is self-contained.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

#: Files that define shared common table expressions rather than queries.
SHARED = ("parsed_landing", "readings", "settled_full", "settled", "stations_typed",
          "latest_catalog", "sensor_rows", "daily_rain")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            return [x.strip() for x in line[len("-- needs:"):].split(",") if x.strip()]
    return []


def _body(text: str) -> str:
    return "\n".join(x for x in text.splitlines() if not x.lstrip().startswith("--")).strip()


def _strip_with(text: str) -> str:
    return text[4:].lstrip() if text[:4].upper() == "WITH" else text


def _resolve(name: str, seen: list[str]) -> None:
    for dep in _needs(_read(name)):
        if dep not in seen:
            _resolve(dep, seen)
            seen.append(dep)


@cache
def reference_sql(name: str) -> str:
    """The self-contained reference statement of query ``name``."""
    deps: list[str] = []
    _resolve(name, deps)
    body = _body(_read(name))
    ctes = [_strip_with(_body(_read(d))) for d in deps]
    if not ctes:
        return body
    head = "WITH "
    if body.upper().startswith("WITH RECURSIVE"):
        head, body = "WITH RECURSIVE ", "WITH " + body[len("WITH RECURSIVE"):].lstrip()
    if body[:4].upper() == "WITH":
        return head + ",\n".join(ctes) + ",\n" + _strip_with(body)
    return head + ",\n".join(ctes) + "\n" + body


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    names = [p.name[:-4] for p in resources.files(__package__).iterdir()
             if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in SHARED)
