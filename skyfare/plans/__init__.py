"""Jobs over the named tables of a data folder.

Each public function takes a session and the folder holding the Parquet
tables and returns a DataFrame; the ones that write also take target paths.
"""
