"""Short-term rental listing analytics on Spark.

The package turns landed crawl responses, a hand-curated listing registry and a
city's public property records into registry refreshes, compliance maps and
neighbourhood sales reports. Every job is a DataFrame plan; nothing is pulled
through the Spark driver except single scalars such as the id of a crawl.

Subpackages:

* ``functions``  column expressions (text cleaning, owner names, geometry tests)
* ``sources``    readers and writers for landed pages, the registry, GeoJSON
                 layers, sales records and versioned output directories
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      end-to-end jobs and one entry point per named query
* ``streaming``  Structured Streaming jobs that keep tables current as files land
"""

DEFAULT_CITY = "Larkford"
