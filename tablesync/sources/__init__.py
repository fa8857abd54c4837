"""Readers and writers: file drops (``files``) and table writes (``tables``)."""
