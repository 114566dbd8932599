"""Structured Streaming jobs: series, starts and forecasts kept current as
defect rows arrive, feed ingestion, and status-change upserts.

All of them are restartable from their checkpoint location: source offsets
and aggregation state live there, and every sink write is idempotent per
micro-batch (a whole-table overwrite computed from state, or an overwrite of
that batch's own partition), so a replayed batch neither loses nor
double-counts rows.
"""
