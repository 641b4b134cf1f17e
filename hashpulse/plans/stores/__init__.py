"""Incrementally maintained tables: post archives, totals and report history."""
