"""Domain logic implemented as DataFrame transformations.

Operators are independent of input and output paths. Most are lazy; those that reuse an intermediate result
materialize it to scratch storage.
"""
