"""Reading and writing the service tables, the request log and documents."""
