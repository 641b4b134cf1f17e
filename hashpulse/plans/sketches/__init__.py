"""Approximate aggregates and samples computed from bounded-size sketches."""
