"""DataFrame -> DataFrame analytics, one module per subject.

Operators are lazy and pure: they never collect, read the clock or cache.
Inputs are the raw feeds (see ``finlens.sources``) or other operators' results.
"""
