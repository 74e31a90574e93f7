"""Built-in jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also accept an ``output_dir``. If it is omitted, they write to a temporary
directory that exists for the lifetime of the application.
"""
