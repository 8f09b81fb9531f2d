"""Tabulary turns statistical publications into tidy, revision-aware tables with Spark."""

__version__ = "0.1.0"
