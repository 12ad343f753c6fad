"""DataFrame transformations parameterized by column name.

Missing values must be null. The readers in ``forecourt.sources`` convert NaN to null; apply
``nan_to_null`` to DataFrames from any other source.
"""
