"""The jobs, one function per result table, with their reference SQL."""
