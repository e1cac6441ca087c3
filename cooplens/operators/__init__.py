"""Relational building blocks: snapshots, lookups, first rows, gap-free ids, updates."""
