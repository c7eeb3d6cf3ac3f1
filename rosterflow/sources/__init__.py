"""Readers and writers: landing tables and text files, and the layer folders."""
