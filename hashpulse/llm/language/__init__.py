"""Language identification by cross-parsing against labelled reference text."""
