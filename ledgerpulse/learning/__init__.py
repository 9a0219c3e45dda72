"""Models trained on the bank's historical data with Spark MLlib."""
