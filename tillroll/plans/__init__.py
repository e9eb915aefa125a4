"""Named jobs over a folder of input tables.

Every public function here takes ``(spark, tables_dir)`` and returns a lazy
DataFrame; the ``*_SQL`` constants beside them state the same result in plain
SQL over the raw tables and serve as reference checks in the tests.
"""
