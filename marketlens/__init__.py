"""marketlens: marketplace analytics as composable Spark DataFrame functions.

The library lands raw marketplace extracts (orders, customers, items, payments,
reviews, products, sellers, geolocation and three lookups), cleans them into
typed staging frames, models them into a star schema, and computes analytics
marts, profiles, data-quality checks, statistical tests, a logistic model and
A/B test designs on top. Every step is a function from DataFrames to a
DataFrame, so Catalyst sees one plan per question.

Sub-packages:

* ``sources``   - raw table schemas, readers, landing, CSV export, versioned tables
* ``functions`` - reusable column expressions (cleaning, exact ratios, statistics)
* ``operators`` - staging, roll-ups, star schema, marts, reports, profiling,
                  quality checks, inference, regression, experiments
* ``plans``     - the warehouse wiring and the end-to-end jobs, one per question
* ``streaming`` - Structured Streaming jobs and the incremental order fact
"""

__version__ = "0.1.0"
