"""Streaming jobs that incrementally update a result as matrix files arrive in a directory.

Each job writes `result`, `quarantine` and `checkpoints` under its output path. When restarted with the same
path, it resumes from its checkpoint with exactly-once semantics. There are no watermarks, because
late records are always included.
"""
