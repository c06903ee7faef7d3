"""Jobs: each reads the input tables in ``data_dir``, applies operators and returns a DataFrame.

A job that stores something takes an ``output_dir``, which it uses as a ``Store``. Without one it
writes to a new place in the cluster's shared folder.

Beside each module, ``<module>_sql.py`` states the same results in DuckDB's SQL, written the plain
way with no regard for scale. The tests compare the two.
"""
