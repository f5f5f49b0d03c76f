"""Named queries.  Each takes DataFrames (or a Spark session and a table folder)
and returns the query's result DataFrame."""
