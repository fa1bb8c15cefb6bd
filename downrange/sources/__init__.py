"""Readers and writers: declared schemas, file formats, raw text storage and versioned outputs."""
