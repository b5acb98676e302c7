"""Structured Streaming jobs over landing sample rows and delivered CSV lines.

Every job keeps its progress and state in a checkpoint folder, so it can be
stopped and restarted (or lose executors) without losing or doubling rows.
"""
