"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<name>.sql`` file is one query over the tables registered as views
under their names.  ``@name`` inside a file stands for the query of
``name.sql`` as a subquery, so shared steps are written once, and
``@name[key=value;...]`` fills that file's ``{{key}}`` placeholders.  A
file declares its placeholders' defaults on a first line
``-- params: key=value; ...``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"@([a-z_]+)(?:\[([^\]]*)\])?")


def _defaults(text: str) -> dict[str, str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- params:"):
        return {}
    out = {}
    for item in first[len("-- params:"):].split(";"):
        if "=" in item:
            k, v = item.split("=", 1)
            out[k.strip()] = v.strip()
    return out


def expected_sql(name: str, params: dict[str, str] | None = None) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    values = {**_defaults(text), **(params or {})}
    for k, v in values.items():
        text = text.replace("{{" + k + "}}", v)

    def expand(m: re.Match) -> str:
        args = {}
        for item in (m.group(2) or "").split(";"):
            if "=" in item:
                k, v = item.split("=", 1)
                args[k.strip()] = v.strip()
        return f"({expected_sql(m.group(1), args)})"

    body = "\n".join(line for line in text.splitlines() if not line.startswith("-- params:"))
    return _INCLUDE.sub(expand, body).strip().rstrip(";")
