"""Training-data preparation: cleaning, de-duplicating, mixing and packing document corpora.

Every operator takes and returns DataFrames, names its column arguments, and
works over any number of rows. Each module's docstring says what happens to
nulls, empty tables and repeated rows.
"""
