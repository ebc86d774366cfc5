"""tiffin: food-delivery order analytics on Spark.

Raw CSV order feeds are landed by load date, parsed into a typed staging
table, checked for quality, modelled as a restaurant / customer / order star
schema and summarised in marts and headline metrics.  Every step is a Spark
DataFrame job; see README.md for the module map.
"""

__all__ = ["schema", "session"]
