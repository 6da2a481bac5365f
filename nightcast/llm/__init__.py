"""Text corpus preprocessing for language model training.

The top-level modules are operators that take and return DataFrames. ``support`` contains shared Spark utilities,
``models`` contains NumPy models that run inside Spark tasks, and ``text`` contains scanners that convert batches
of text to arrays. Nothing else in the library depends on this package.
"""
