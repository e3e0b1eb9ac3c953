"""Slow, pure-Python reference implementations of jobs not expressible in SQL. They share no logic with the library."""
