"""Jobs: each reads its tables from a folder (or the catalog) and returns or
writes DataFrames.  Table folders hold one ``<table>.parquet`` per table."""
