"""Readers and writers for raw inputs, processed files, JSON bundles and the table store."""
