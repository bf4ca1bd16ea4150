"""Streaming jobs over feeds of upload events and downloaded sheets.

Feeds have at-least-once, unordered delivery, and late rows must never be dropped. The jobs
therefore use no watermarks and keep their state on disk, in RocksDB or in a table.
"""
