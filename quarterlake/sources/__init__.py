"""Readers and writers for input tables, TSV and JSON files, warehouse tables and HTTP."""
