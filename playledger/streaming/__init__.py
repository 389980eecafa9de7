"""Structured Streaming jobs that consume the feeds as file streams.

Events can arrive a month late and must not be dropped, so no job uses a watermark. State that grows with
the player count is stored in tables partitioned by event time, and each micro-batch reads only the
affected partitions. Each call processes the available files and returns the stored result; the
next call with the same ``out_dir`` resumes from the checkpoint. With ``every_seconds``, a job runs
at that trigger interval until stopped. ``files_per_batch`` limits the micro-batch size.
"""
