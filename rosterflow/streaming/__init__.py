"""Continuous versions of the load: landing files arriving as a stream."""
