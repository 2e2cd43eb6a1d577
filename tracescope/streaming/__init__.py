"""Structured Streaming versions of the analyses, fed by newly landed line files."""
