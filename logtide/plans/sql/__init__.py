"""DuckDB SQL that states what some jobs return, over the same tables
registered as views under their names. Used by the tests as an independent
second implementation. One file per job, named after it. A statement whose
first line is ``-- uses: NAME`` is preceded by the shared steps in
``_NAME.sql`` (a list of named subqueries); several names are separated
by commas and included in order."""

from __future__ import annotations

from importlib import resources


def _expand(text: str) -> str:
    first, _, body = text.partition("\n")
    if not first.startswith("-- uses:"):
        return text
    names = [n.strip() for n in first.split(":", 1)[1].split(",")]
    shared = ",\n".join(
        resources.files(__package__).joinpath(f"_{n}.sql").read_text().rstrip() for n in names
    )
    body = body.lstrip()
    if body[:4].upper() == "WITH":
        return "WITH " + shared.rstrip() + ",\n" + body[4:].lstrip()
    return "WITH " + shared.rstrip() + "\n" + body


def load(name: str) -> str:
    return _expand(resources.files(__package__).joinpath(f"{name}.sql").read_text())


def available() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[: -len(".sql")]] = _expand(entry.read_text())
    return out
