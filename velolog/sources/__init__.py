"""Reading and writing the tables and streams the jobs work on."""
