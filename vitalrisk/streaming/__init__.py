"""Structured Streaming jobs that update their output tables incrementally.

Each job processes the rows added since its last run and returns its current output table. Rerun it
with the same `output_dir` to process new data or resume after an interruption, with exactly-once
results. With `poll_seconds` set, it keeps running and polls for new files at that interval. A
growing input table must be a directory of files; a single file that has changed is rejected.

Devices can be offline for weeks, so no job sets a watermark or drops late data.
"""
