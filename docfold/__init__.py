"""docfold: Spark jobs that turn streams and folders of JSON documents into tables.

The package validates sign-up messages and files them per user, splits nested
résumé documents into seven related tables, loads new files incrementally
without duplicates, relays document collections to message topics and keeps
weighted running word counts.  Every job is a DataFrame or Structured
Streaming plan, so the same code runs on a laptop and on a large cluster.

Layout:
  functions  Column -> Column helpers (strict JSON, UTF-8, keys, paths, dates, draws)
  sources    readers for topics, file listings, collections and tables
  operators  DataFrame -> DataFrame transformations (projections, joins, counts)
  sinks      table, file, topic and collection writers
  streaming  stateful and incremental streaming jobs
  plans      end-to-end jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
