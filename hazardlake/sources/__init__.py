"""Edges of the lake: the message topic, table folders and the serving catalog."""
