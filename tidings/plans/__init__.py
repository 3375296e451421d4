"""Built-in jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write data use a new directory under ``spark.checkpoint.dir``, which exists until the
application ends. To persist results, call the operators and streams with your own paths.
"""
