"""Reference SQL (DuckDB dialect) stating the results of the exact queries.

Each ``<name>.sql`` file in this folder computes what the query of the same
name returns, over views named after the tables. Tests compare each query
with its SQL on small tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_queries() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(_HERE)):
        if fn.endswith(".sql"):
            with open(os.path.join(_HERE, fn), encoding="utf-8") as fh:
                out[fn[:-4]] = fh.read()
    return out
