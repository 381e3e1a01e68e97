"""Stage plans, write jobs, named jobs over stored tables, and run parameters."""
