"""Ready-made jobs over a folder of fleet tables, and their reference SQL."""
