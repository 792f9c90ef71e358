"""Results in a form that tests can compare."""

from __future__ import annotations


def rows_of(df):
    """Collect a small result as a sorted list of plain tuples."""
    out = []
    for r in df.collect():
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return sorted(out, key=repr)
