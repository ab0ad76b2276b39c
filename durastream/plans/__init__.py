"""Jobs: each reads the tables it needs from a data folder and returns the
result DataFrame.  Every job takes ``(spark, data_dir)``."""
