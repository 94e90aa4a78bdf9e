"""Writers: append, replace one partition slice, replace a whole table."""
