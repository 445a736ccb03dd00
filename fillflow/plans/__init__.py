"""Jobs: each takes a Spark session and the folder holding the tables and returns a DataFrame."""
