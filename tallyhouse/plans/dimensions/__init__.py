"""Jobs that load, clean and refresh the dimensions."""
