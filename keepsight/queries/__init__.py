"""Built-in queries. Each takes `(spark, data_folder)` and returns a DataFrame.

They run the library's operators and jobs on the tables in a data folder, with default settings.
Queries that write output put it under `spark.checkpoint.dir`, where it lasts until the application exits.
To persist the results, call the job in `keepsight.plans` or `keepsight.streaming` with an output path instead.
"""
