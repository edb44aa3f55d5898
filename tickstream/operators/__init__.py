"""DataFrame -> DataFrame transforms: frames, records, bars, prices and reports.

Each works on a batch or a streaming DataFrame alike, except the reports and
the store audit, which read stored tables.
"""
