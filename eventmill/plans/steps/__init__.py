"""Queries for debugging individual steps of the feature job.

Each query returns the full event history after one step, using the same functions as the job itself.
Use them to find the step at which an export row got an unexpected value, was duplicated, or was dropped.
"""
