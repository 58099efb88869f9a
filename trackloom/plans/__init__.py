"""Jobs over a data folder.

Each job takes a session and the folder and returns a DataFrame. One that writes also takes `output_dir`,
and writes to a new place in the shared checkpoint folder without it. Beside each module, a `_sql` module
states the same results in DuckDB SQL, as an independent definition that the tests compare them with.
"""
