"""Readers and writers for raw tables, CSV files, warehouse tables and intermediate results."""
