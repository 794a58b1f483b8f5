"""Reusable DataFrame transformations that tolerate data skew from a high-volume station."""
