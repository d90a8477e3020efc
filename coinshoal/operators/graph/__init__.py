"""Graph algorithms on DataFrames.

Vertices have a 64-bit ``id``; edges have ``src`` and ``dst``. Where an algorithm takes a ``scope``,
those columns identify independent graphs, such as one per year, that are processed in the same passes.
"""
