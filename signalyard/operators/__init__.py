"""Lazy DataFrame transforms, one module per domain."""
