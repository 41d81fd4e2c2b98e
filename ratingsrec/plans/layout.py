"""Where the three input tables live inside a data folder."""

from __future__ import annotations


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (reviews, users or businesses) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
