"""Structured Streaming checks and loads.

No job uses a watermark, because an audit must not drop late data. Results are therefore
independent of arrival order and micro-batch boundaries. Each job stores its checkpoints and tables
under a single ``path`` and resumes from there on restart.
"""
