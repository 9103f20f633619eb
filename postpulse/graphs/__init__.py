"""Iterative graph algorithms for reply and quote networks."""
