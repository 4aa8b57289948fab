"""Declared schemas, raw table readers and table sinks."""
