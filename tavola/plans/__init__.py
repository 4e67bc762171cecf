"""Jobs: each reads the stored tables from a folder and runs one operator over them."""
