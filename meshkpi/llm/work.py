"""Work tables of the training-data jobs.

A step whose result is read more than once is written as Parquet below the
session's shared checkpoint folder and read back: the work is done once, and a
lost executor costs a re-read instead of a recomputation.
"""

from __future__ import annotations

from meshkpi.sources.storage import stored

__all__ = ["stored"]
