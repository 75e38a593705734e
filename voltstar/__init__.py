"""voltstar: power-sector feed cleaning, star-schema loading and reporting on Spark.

The library turns three raw regulator feeds (monthly energy returns, an outage
incident log and monthly renewable output returns) into cleaned feeds, a star
schema warehouse and analytical views, all as lazy DataFrame plans.

Layout:

* ``voltstar.functions``  column expressions (rounding, derived measures, parsing)
* ``voltstar.operators``  generic DataFrame operators (imputing, clipping, checks,
  keys, deduplication, joins)
* ``voltstar.sources``    readers and writers (raw feeds, CSV, the warehouse)
* ``voltstar.plans``      composed jobs: transforms, dimension building, fact
  loads, reports
* ``voltstar.streaming``  incremental outage loading as a Structured Streaming job
"""

__version__ = "0.1.0"
