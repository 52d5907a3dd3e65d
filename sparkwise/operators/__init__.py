"""DataFrame operators. Each takes DataFrames and column names and returns a DataFrame; none mutates
its input or pulls data-sized results to the driver."""
