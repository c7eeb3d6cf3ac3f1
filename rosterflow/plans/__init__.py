"""Stage compositions and the named jobs built on them."""
