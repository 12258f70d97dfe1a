"""Reference SQL (DuckDB dialect) stating what each batch job returns, used to test the jobs.

Each ``<job>.sql`` is one statement over the input tables registered as views under their
own names. Steps shared by several statements live in their own files; a statement names
them on its first line as ``-- after: <file> <file> ...`` and they are put in front of it,
in that order. A stream whose final table equals a batch job's result names that job's
statement the same way.
"""

from __future__ import annotations

from importlib import resources

_AFTER = "-- after:"


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``, with its shared steps in front."""
    text = _text(name)
    first, _, rest = text.partition("\n")
    if not first.startswith(_AFTER):
        return text
    steps = [reference_sql(step) for step in first[len(_AFTER):].split()]
    return "".join(steps) + rest


def reference_names() -> list[str]:
    """Jobs that have a reference statement.

    Shared step files are left out: they have no ``-- after:`` line and start with
    ``WITH`` or a ``,`` that continues one.
    """
    names = []
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            text = entry.read_text()
            body = "\n".join(l for l in text.splitlines() if not l.startswith("--")).lstrip()
            if text.startswith(_AFTER) or not (body.startswith("WITH") or body.startswith(",")):
                names.append(entry.name[:-4])
    return sorted(names)
