"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``batch`` holds the decode, validate, bar and report jobs; ``stores`` the
jobs that merge into the keyed bar stores and the price cache.
"""
