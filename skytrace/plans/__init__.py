"""Named jobs: each reads its tables from a folder and returns a DataFrame.

Every job takes (spark, tables_dir), where tables_dir holds one
`<table>.parquet` per table, and runs over the whole tables.
"""
