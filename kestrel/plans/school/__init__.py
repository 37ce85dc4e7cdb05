"""Peer-review school: check outcomes, review points, XP and progress reports."""
