"""Slow, row-by-row reference implementations of the jobs, independent of Spark and the library.

Each function is named after a job, takes ``Tables`` and yields the job's rows as tuples.
"""

from tests.bruteforce import accounts, drops, files, housing, prices, social, trade
from tests.bruteforce.tables import Tables

MODULES = (accounts, drops, files, housing, prices, social, trade)

__all__ = ["Tables", "find"]


def find(job: str):
    """Return the brute-force implementation of a job, or None if there is none."""
    return next(
        (getattr(module, job) for module in MODULES if hasattr(module, job)), None
    )
