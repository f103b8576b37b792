"""DataFrame transformations used to build the jobs. None depends on row order or the current time."""
