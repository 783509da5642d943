"""Read-only queries. Each takes a session and a folder, and returns a DataFrame.

``warehouse_dir`` is a warehouse folder or a folder with an extract. ``tables_dir`` is a capture: a folder
with an archived drop, which also holds a warehouse or an extract where a report compares the two.
"""
