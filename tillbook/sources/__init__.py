"""Schemas, readers, validation and file formats for the input tables."""
