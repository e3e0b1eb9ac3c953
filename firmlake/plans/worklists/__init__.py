"""Determine which codes a run must process and which it can skip."""
