"""Readers for the listening tables and parsers for their raw text form."""
