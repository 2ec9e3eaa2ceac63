"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job returns a ``DataStreamWriter`` that is fully configured except for its trigger. Pass it to
``runs.process_available_data`` from a scheduler, or set a trigger and start it as a long-running
query. None of the jobs sets a watermark: trips can arrive weeks late and must never be dropped.
"""
