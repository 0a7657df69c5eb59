"""End-to-end jobs over a folder of input tables.

Each job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``<tables_dir>/<name>.parquet``, runs the Spark plan and
returns its result.  Jobs that write (files, tables, topics) put their output
in a fresh folder below the session's shared checkpoint folder.

signup_topic  decode, validate, key and route sign-up messages; reject reports; idle heartbeats
signup_files  read the sign-up landing folder; incremental loads into the sign-up table
resumes       résumé section projections, load status and the seven-table fan-out
collection    stored document collection: scans, serialisation, relay, end-to-end pipeline
people        people bundles: one row per person, per-person text export and conflicts
words         weighted word counts, running counts, milestones, word cycle, seeded draws
streams       the continuous forms, taking a streaming source and a work folder
"""
