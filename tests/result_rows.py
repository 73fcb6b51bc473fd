"""Comparable rows of a result."""

from __future__ import annotations


def rows(df, *cols):
    """Rows of ``df`` as sorted tuples (optionally of the given columns)."""
    if cols:
        df = df.select(*cols)
    return sorted(tuple(r) for r in df.collect())
