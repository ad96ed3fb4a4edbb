"""Structured Streaming forms of landing and of keeping staged tables and facts current."""
