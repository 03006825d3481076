"""Readers for tables, manifests, archive files and manually maintained lookup files."""
