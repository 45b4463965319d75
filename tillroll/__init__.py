"""tillroll: retail order analytics on Spark DataFrames.

Reports (sales, products, customers, payments), customer identity resolution,
order intake, cart state, table upkeep and streaming twins, written as
DataFrame-to-DataFrame functions over the shop's tables.
"""

from tillroll.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
