"""cardlake: retail-bank card and loan analytics on Spark.

The package turns the raw feeds of a card system (branch, customer and
card-transaction records, loan-endpoint fetches, request logs) into clean
warehouse tables, and answers account, billing, reporting, data-quality and
streaming questions over them as lazy Spark DataFrames.

Layout:

* ``functions``  - column expressions (cleaning rules, exact cent sums, dates).
* ``sources``    - feed, JSON, JDBC and HTTP-endpoint readers and writers.
* ``operators``  - DataFrame -> DataFrame building blocks, one per question.
* ``plans``      - whole jobs over a folder of feed tables: load, merge, ingest.
* ``streaming``  - Structured Streaming versions of the load and state jobs.
"""

__version__ = "0.1.0"
