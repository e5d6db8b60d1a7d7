"""Restartable Structured Streaming versions of the jobs.

All jobs read a topic (or a folder of capture files standing in for one)
from the earliest offset, keep their progress in a checkpoint folder, and
write outputs that a restart neither loses nor repeats.
"""
