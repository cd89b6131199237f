"""Controls, disclosures and risk reports, implemented as DataFrame transformations.

A `book` is a table of accepted snapshots. Amounts are never summed across currencies.
Unless a report states otherwise, codes are compared exactly and null is treated as a distinct value.
"""
