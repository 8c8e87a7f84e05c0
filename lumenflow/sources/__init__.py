"""Readers for raw tables, landed objects and broker messages."""
