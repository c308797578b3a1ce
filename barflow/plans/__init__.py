"""Named jobs: each reads the tables under a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per
table. Where a job's result can be stated in SQL, the SQL sits beside it as a
module constant and the tests compare the two.
"""
