"""Jobs: read a folder of tables, compose operators, return or publish results."""
