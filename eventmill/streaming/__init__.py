"""Structured Streaming jobs that incrementally update stored results as events arrive.

Devices deliver events days late and reruns resend whole days, so these jobs set no watermark and never drop late
data. Each job processes all available input, checkpoints and stops; the next call resumes from the checkpoint.
"""
