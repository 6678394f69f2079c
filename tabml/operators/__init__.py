"""Schema-independent DataFrame operators.

Every operator takes DataFrames and column names and returns a DataFrame.
Only results sized by the number of columns, classes or model parameters are
ever brought to the driver.
"""
