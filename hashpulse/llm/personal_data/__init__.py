"""Detect PII (email addresses, IP addresses, card numbers, phone numbers) entirely in the JVM."""
