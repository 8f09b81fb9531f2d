"""Writers that publish tables atomically and keep their version history."""

from tabulary.sinks.table import Table
from tabulary.sinks.warehouse import Warehouse

__all__ = ["Table", "Warehouse"]
