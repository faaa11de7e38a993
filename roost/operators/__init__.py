"""Table operators: DataFrames in, DataFrame out, built from native Spark expressions."""
