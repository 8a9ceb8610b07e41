"""Readers: table folders, delimited lines, raw logs, store cells and dumps."""
