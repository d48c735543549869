"""The analytics jobs, each a function from source tables to a DataFrame."""
