"""Reports built on the models and raw tables. Each takes a SparkSession and a data source."""
