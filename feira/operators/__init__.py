"""DataFrame -> DataFrame operators: cleaning, integrity, profiling and more."""
