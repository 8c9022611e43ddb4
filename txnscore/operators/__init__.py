"""DataFrame -> DataFrame jobs, one function per analytical operation."""
