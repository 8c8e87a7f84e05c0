"""lumenflow: Spark-native jobs for customer, sales, activity and chat data.

Every job is a plain function over DataFrames; Catalyst and adaptive query
execution pick the physical plan. Sub-packages:

- ``sources``: typed readers for raw tables, landed objects and broker messages.
- ``functions``: column expressions (cleaning, masking, encryption, formatting).
- ``operators``: reusable DataFrame operators (dedupe, upsert, positions,
  prefix scans, idle-gap detection, ordered uniqueness).
- ``plans``: the named jobs, each taking ``(spark, root)`` where ``root`` is
  the folder holding the input tables.
- ``streaming``: the Structured Streaming activity job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
