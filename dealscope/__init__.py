"""Win/loss forecasting for CRM deals, built as Spark DataFrame and MLlib jobs.

Sub-packages:

* ``sources``   - table readers, CSV and JSON sinks, the run registry and the model store.
* ``functions`` - column expressions shared by the jobs (dates, logs, ratios, labels).
* ``operators`` - reusable DataFrame operators: exact global ranking, strict as-of totals,
  keyed prior totals, preprocessing, metrics and nearest-neighbour scoring.
* ``plans``     - the jobs themselves, one function per job taking ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming versions of the history and scoring jobs.
"""

__version__ = "0.1.0"
