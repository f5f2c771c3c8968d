"""Reference SQL, in DuckDB's dialect, stating what several jobs return.

``published_orders.sql`` holds the cleaning chain as common table
expressions over the views ``feed_historical``, ``feed_recent`` and
``city_country``; every other file is a final ``SELECT`` over those names.
The test suite runs them in DuckDB and compares the Spark jobs' rows.
"""

from __future__ import annotations

from importlib import resources

CHAIN = "published_orders"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the statements that have reference SQL."""
    names = [
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    ]
    return sorted(n for n in names if n != CHAIN and not n.startswith("_"))


def _expand(text: str) -> str:
    """Replace ``{{part}}`` markers with the text of ``part.sql``."""
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + _read(text[start + 2:end]).strip() + text[end + 2:]
    return text


def reference_sql(name: str) -> str:
    """Full statement: the cleaning chain followed by ``name``'s query.

    A query may continue the chain's list of common table expressions by
    starting with a comma.
    """
    return _read(CHAIN).rstrip().rstrip(",") + "\n" + _expand(_read(name))
