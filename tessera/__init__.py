"""tessera: batch and streaming analytics for an online lottery retailer, built on Spark.

The package is organised by concern:

* ``tessera.sources``   - reading the raw tables, delimited files and the staged JSON feed;
                          writing result tables and versioned (upserted) tables.
* ``tessera.functions`` - ``Column`` expressions: text cleanup, name and phone formatting,
                          contact-format rules, lenient number and instant parsing.
* ``tessera.operators`` - reusable DataFrame operators: token explosion, top-k and arg-extremes,
                          salted joins for heavy keys, upsert, connected components,
                          pointer chasing.
* ``tessera.plans``     - the jobs themselves (draws, audience, payments, generation,
                          contacts, school), each a function of DataFrames plus a runner
                          that reads the tables from a folder.
* ``tessera.streaming`` - Structured Streaming versions of the incremental jobs.

Every job is expressed with Spark's own DataFrame operators so that Catalyst prunes
columns, pushes filters into the Parquet scan and plans partial aggregation; nothing
is collected to the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
