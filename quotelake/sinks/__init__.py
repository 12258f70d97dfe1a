"""Sinks: reports, topics, stored tables and number files."""

__all__ = [
           ]
