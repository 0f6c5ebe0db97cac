"""Structured Streaming jobs that process input as it arrives.

Each ``start_*`` function takes a streaming DataFrame, a target table and a checkpoint folder, and
returns the running query. By default it processes the available data and stops; with ``every`` it
keeps running at that interval. A target table and its checkpoint must be kept or deleted together.

No job uses a watermark, because late data must never be dropped.
"""
