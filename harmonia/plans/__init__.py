"""Jobs: each reads the input tables under a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; jobs that publish tables also take
an optional ``out_dir`` (default: the session's warehouse directory).
"""
