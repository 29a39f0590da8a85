"""Catalog table and view management: definitions, writes, replacement, schema evolution and retention."""
