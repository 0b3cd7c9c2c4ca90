"""Sinks: data-lake layers (raw, stage, analytics) and warehouse loads."""
