"""Structured Streaming jobs that incrementally update study tables as claims and visits arrive.

Claims can arrive years late and must still be counted, so no watermark is used. Without one,
operator state would grow unbounded on the executors. History is therefore kept in the stored
tables, and each micro-batch is merged only with the history of the people it contains.
"""
