"""Readers for record tables, bulk feeds and landing directories."""
