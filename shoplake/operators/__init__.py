"""Reusable ``DataFrame -> DataFrame`` building blocks."""

from shoplake.operators.dedup import drop_missing_required, keep_first
from shoplake.operators.keys import enforce_foreign_keys

__all__ = [
    "drop_missing_required",
    "enforce_foreign_keys",
    "keep_first",
]
