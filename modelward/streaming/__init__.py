"""Structured Streaming jobs that incrementally update output tables.

Each job has two layers. A builder such as ``track_model_metrics`` takes any streaming DataFrame
and returns a ``TableFeed``, which can be started with any trigger. The corresponding ``stream_*``
job uses a stored table as the source, processes all available data and returns the output table.
Rerunning it with the same ``output_dir`` resumes from its checkpoint.
"""
