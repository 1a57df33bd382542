"""End-to-end jobs. Each takes a Spark session and an input root folder and returns a DataFrame."""
