"""Named jobs: each takes a SparkSession and the folder of export tables and returns a DataFrame."""
