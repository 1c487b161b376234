"""Queries composed from sources, functions and operators; each takes (spark, data_dir, ...)."""
