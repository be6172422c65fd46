"""Readers with declared schemas, rule loaders, CSV intake and sinks."""
