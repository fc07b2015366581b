"""Compositions of operators: the layered model, runnable jobs, refresh and incremental plans."""
