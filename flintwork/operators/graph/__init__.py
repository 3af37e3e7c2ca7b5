"""Directed property graphs on plain DataFrames: structure, PageRank and motif search."""
