"""Readers for the input tables and their raw source files."""

from tabulary.sources.catalog import Sources

__all__ = ["Sources"]
