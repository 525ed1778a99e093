"""Readers of bronze documents and uploads, declared schemas, and table sinks."""
