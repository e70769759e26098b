"""DataFrame -> DataFrame operators of the datamart and its profiling reports."""
