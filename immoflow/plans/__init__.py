"""Jobs: each public function takes ``(spark, data_dir, **parameters)`` and returns a DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` per stored table. The ``*_SQL``
constants next to some jobs state the same result as plain SQL over views named after
those tables; tests compare the two.
"""
