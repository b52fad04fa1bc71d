"""Card price analytics on Spark.

Reads scraped card databases and later price scrapes, unpacks packed daily
price histories into time series, labels each price with its next move,
profiles the data, trains forecasting and series-classification models with
MLlib and writes a ranked buy / sell / do-nothing trade report.
"""

__all__ = ["schemas", "session"]
