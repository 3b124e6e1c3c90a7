"""malthouse: a Spark-native refinery for a paged brewery directory.

Raw JSON records land as dated bronze batches, are checked against a record
contract, and are promoted into a cleaned, deduplicated silver table and an
aggregated gold table. Every step is a DataFrame operator that Spark plans and
runs distributed; see the README for the map of modules.
"""

__version__ = "0.1.0"
