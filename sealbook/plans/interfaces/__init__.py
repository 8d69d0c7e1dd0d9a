"""Catalogs and loader configs derived from compiled contract interfaces (ABI documents)."""
