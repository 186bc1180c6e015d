"""Readers and writers for the tables tidemark works on."""
