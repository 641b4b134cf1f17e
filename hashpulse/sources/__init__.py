"""Data sources: tables, landing directories and topics."""
