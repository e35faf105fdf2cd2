"""Readers for the archive, the dimensions, the message stream and workbooks."""
