"""Structured Streaming jobs: sales totals and event-log summaries kept current as files arrive."""
