"""Named jobs.  Each takes ``(spark, root)``, ``root`` being the folder that
holds the input tables, and returns its result as a DataFrame."""
