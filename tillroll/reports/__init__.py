"""Reports. Each takes a session and a source and returns a DataFrame.

The ``.sql`` file named after a report is its reference implementation in plain DuckDB SQL, using
the default arguments. The tests check that both produce the same result.
"""
