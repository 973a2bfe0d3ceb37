"""Impact scoring and reporting for large catalogs of scientific datasets, on Spark.

The catalog holds one nested document per dataset, keyed by ``(accession, database)``.
The library turns each document's citation, reanalysis, view, download and search
counts into comparable impact scores, writes computed or delivered scores back into
new catalog snapshots, and builds domain-link reports and catalog health reports.

Layout:

* ``sources``   readers with explicit schemas (catalog, deliveries, JSON export)
* ``sinks``     snapshot and report writers that never overwrite their input
* ``functions`` ``Column -> Column`` building blocks (count cleaning, scaling, tokens)
* ``operators`` ``DataFrame -> DataFrame`` steps (dedup, flatten, bounds, lookups, patch)
* ``plans``     end-to-end jobs, each with a ``*_job(spark, tables_dir)`` entry point
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
