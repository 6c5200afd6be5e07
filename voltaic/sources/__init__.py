"""Reading stored tables, decoding landed responses, and writing results."""
