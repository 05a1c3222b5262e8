"""Structured Streaming jobs that incrementally update tables as files and messages arrive.

Corrections can arrive for arbitrarily old weeks, so no watermark can bound these jobs' state.
State is stored in keyed tables in the job's output directory, next to the streaming checkpoint,
rather than in executor memory. Rerun a job with the same ``output_dir`` to resume it: Spark
replays any unfinished batch, and merges are idempotent.

By default a job processes the available data, stops and returns its table. Set ``every`` to a
trigger interval, such as ``"5 minutes"``, to keep it running.
"""
