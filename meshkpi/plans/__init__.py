"""Jobs: each reads the named tables of a tables folder and returns a DataFrame.

A job function takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults of the standard report.  Jobs that maintain tables write them below
the session's shared checkpoint folder and return what they read back.
"""
