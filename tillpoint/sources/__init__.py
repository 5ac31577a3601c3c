"""Readers and writers: stored tables, wire envelopes, archives and sinks."""
