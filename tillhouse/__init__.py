"""tillhouse: a retail sales warehouse built as Spark jobs.

Landing tables (sale lines, customer and product feeds, the city list and
raw review messages) are loaded into a star of calendar, store, product and
customer dimensions with Type 2 history, a sales fact and a review fact.
Reports, dashboard datasets, integrity checks and streaming loads are plain
DataFrame functions over those tables.

Subpackages:

* ``functions``  - column expressions (title case, population parsing, dates, exact rounding)
* ``operators``  - reusable relational building blocks (dedupe, key numbering,
  size-checked lookups, history merges, integrity checks)
* ``sources``    - readers and writers (landing tables, city CSV, review JSON, star CSV, synthetic rows)
* ``plans``      - the warehouse jobs, reports and dashboard datasets
* ``streaming``  - Structured Streaming versions of the incremental loads
"""

__version__ = "0.1.0"
