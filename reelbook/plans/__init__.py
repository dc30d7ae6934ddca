"""Report definitions. Each report is a function that takes a SparkSession and a source and returns a DataFrame."""
