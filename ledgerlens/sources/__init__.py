"""Declared-schema readers for the record extract, the delivery feed and the item glossary."""
