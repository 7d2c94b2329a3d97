"""DataFrame operators. Each takes and returns DataFrames and works in batch;
operators that make sense on streams also accept streaming DataFrames."""
