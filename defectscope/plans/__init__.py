"""Jobs over the defect warehouse.

Each public job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame; jobs that write tables also take an
output folder.  Builders that take DataFrames sit beside them, for callers
whose tables come from elsewhere (a catalog, JDBC, a stream).
"""
