"""Incremental import on Structured Streaming: loaded tables kept current as files arrive."""
