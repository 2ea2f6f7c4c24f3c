"""Named jobs over the support-desk tables.

Every function here takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``, reads what it needs and returns a lazy DataFrame (or
runs a whole job and returns its summary). The operators they compose live in
``ticketsift.operators``.
"""
