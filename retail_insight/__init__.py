"""Order-level retail analytics on PySpark.

The package turns a marketplace's nine raw export tables into a clean
one-row-per-order master table and the customer, growth, delivery and
experience analyses built on it.  Every operator is a DataFrame-to-DataFrame
function written with Spark's built-in expressions, windows and MLlib.

Sub-packages:

* ``sources``    - declared schemas, table readers, CSV ingest, versioned writes.
* ``functions``  - reusable column expressions and p-value helpers.
* ``operators``  - the analyses (quality, master, eda, rfm, profile, growth,
                   statistics, hypotheses, text, propensity).
* ``plans``      - runnable jobs that read the raw tables and compose operators.
* ``streaming``  - Structured Streaming versions of two incremental jobs.
"""

__version__ = "0.1.0"
