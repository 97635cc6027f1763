"""shoken: trade-area analytics for a home-improvement retail chain, on Apache Spark.

Raw point-of-sale, member, product, store, weather and facility data is refined
through Bronze, Silver and Gold tables into store catchments, sales trends, RFM
segments, data-quality reports and text enrichments. Every job is a DataFrame
or Spark SQL plan; see README.md for the catalogue.
"""

__version__ = "0.1.0"
