"""Readers: line tables, the landing area, portal pages, per-file decoders, fetching."""
