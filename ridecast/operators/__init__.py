"""DataFrame operators. Each takes DataFrames and column names and returns a new DataFrame; none
reads or writes files, collects data or loops over rows on the driver."""
