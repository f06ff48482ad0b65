"""Jobs: whole analyses from input tables to stored and returned results."""
