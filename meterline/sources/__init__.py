"""Reading the input tables and raw lines; writing outputs."""
