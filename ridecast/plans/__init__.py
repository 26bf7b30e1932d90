"""End-to-end jobs. Each job takes a session and the folder holding the input tables, composes
the operators and returns a DataFrame. Jobs whose purpose includes writing a table write it
under ``spark.checkpoint.dir`` (or an ``out_dir`` given by the caller) and return it read back.

Where a job's result can be stated exactly in SQL, its module carries that SQL as a constant
named for what it computes, in DuckDB dialect over views named after the tables; the tests run
it next to the Spark job and compare."""
