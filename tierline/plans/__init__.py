"""Jobs and reports composed from the operators.

Every public query function takes ``(spark, data_dir)``: it reads the input
tables named in its docstring from ``data_dir`` (one parquet folder or file per
table) and returns a DataFrame.
"""
