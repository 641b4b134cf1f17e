"""Monitor input sources for liveness, completeness, timeliness and consistency."""
