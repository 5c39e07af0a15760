"""Fund analytics, implemented as DataFrame transformations.

All modules except ``cleaning`` and ``quality`` expect cleaned datasets, from any source.
"""
