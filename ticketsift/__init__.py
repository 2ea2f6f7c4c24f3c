"""ticketsift: audit, split, featurise, train and evaluate text classifiers on Spark.

Every operator is a plain function from DataFrames to DataFrames. Column names are
arguments, so the same operators serve the multilingual ticket table, the templated
support-case table and any other labelled text table.

Sub-packages:

* ``sources``   - table readers, raw CSV export parsing, model storage.
* ``functions`` - column expressions (Unicode strip, accent folding, tokens, n-grams)
  and small numeric helpers (chi-square tail, Python-style rounding).
* ``operators`` - cleaning, profiling, auditing, splitting, features, models, metrics.
* ``plans``     - whole jobs and named reports composed from the operators.
* ``streaming`` - incremental labelling of arriving tickets.
"""

__version__ = "0.1.0"
