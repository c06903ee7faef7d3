"""Readers and writers for the input tables, the desk's CSV formats and the output store."""
