"""Structured Streaming jobs over the message log and the record change log.

Every job checkpoints to a caller-given location, so a stop and restart neither
loses nor repeats input, and returns the running ``StreamingQuery`` handle.
"""
