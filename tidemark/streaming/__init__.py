"""Streaming jobs over keyed logs.

Each job reads logs or other streams, drops repeated records, keeps its progress
and state in a checkpoint under its output folder, writes its outputs exactly once,
and is resumed by starting it again with the same folder.
"""
