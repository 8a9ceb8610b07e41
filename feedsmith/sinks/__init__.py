"""Writers: delimited text, LIBSVM lines and serving snapshots."""
