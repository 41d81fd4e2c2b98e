"""Column expressions shared by the operators; all run inside the JVM."""

from ratingsrec.functions.columns import dot, key_column, unit_hash

__all__ = ["dot", "key_column", "unit_hash"]
