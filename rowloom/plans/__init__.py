"""End-to-end jobs that read input paths and write output paths. Each is also a `python -m rowloom` command.

A job reads its inputs with their declared schema, writes invalid records to `_quarantine` inside its
output, and publishes that output atomically. These options are shared across jobs:

* `layout` and `width` describe the input. If omitted, they are inferred from the files; see `inputs`.
* `binary_keys` writes sequence files of binary vectors with the given key type instead of Parquet.
"""
