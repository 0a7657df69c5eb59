"""Streaming and event-time jobs.

routing     continuous sign-up routing: latest message per path kept in the state store, rejects quarantined
loads       watched-folder loads: JSON lines, incremental sign-up appends, whole-document backfill
word_count  per-tuple weighted word counts (keyed state) and running-total milestones across micro-batches
ingest      restartable topic ingest that delivers every message once across stops
heartbeats  event-time idle ticks over message times
"""
