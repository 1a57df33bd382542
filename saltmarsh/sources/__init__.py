"""Readers, writers and generators: the order book, sales CSV files, event logs."""
