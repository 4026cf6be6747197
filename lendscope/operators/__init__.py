"""DataFrame operators of the loan workflow; each takes and returns DataFrames."""
