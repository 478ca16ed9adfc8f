"""Log readers, result writers and tables that persist across runs."""
