"""Structured Streaming versions of the trip jobs.

Trip files are read as they land, with the declared trip schema; every query keeps its
progress and state in a checkpoint folder, so a restart resumes where it stopped and
processes each file exactly once.
"""
