"""Reference SQL of the published results, for checking the Spark jobs.

Each ``<name>.sql`` beside the code of its result (in ``operators``, ``plans``
or ``streaming``) selects from the plain-form model definitions in
``operators/model_reference.sql`` (DuckDB dialect, input tables as views named
like the inputs). The plain forms replay every night onto every
snapshot day and join before grouping, so they check the Spark rewrites
independently.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["innsight.operators", "innsight.plans", "innsight.streaming"]
_MODEL = "model_reference.sql"


def _files() -> dict[str, object]:
    found = {}
    for package in _PACKAGES:
        for p in resources.files(package).iterdir():
            if p.name.endswith(".sql"):
                found[p.name[: -len(".sql")]] = p
    return found


def reference_sql_names() -> list[str]:
    """Names of the results that have reference SQL."""
    return sorted(n for n in _files() if n != _MODEL[: -len(".sql")])


def reference_sql(name: str) -> str:
    """One runnable DuckDB query: the model definitions, then the result's own SELECT."""
    files = _files()
    model = files[_MODEL[: -len(".sql")]].read_text(encoding="utf-8").strip()
    return "WITH " + model + "\n" + files[name].read_text(encoding="utf-8").strip()
