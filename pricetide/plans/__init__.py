"""Jobs: each function takes a SparkSession and the folder holding the input
tables, runs one analysis end to end and returns its result as a DataFrame."""
