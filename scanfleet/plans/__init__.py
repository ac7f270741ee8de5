"""Named jobs: each reads the tables of one folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir, **parameters)``; the
parameter defaults are the values of the standard fleet report.
"""
