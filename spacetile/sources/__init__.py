"""Reading raw tables and text files, and writing results."""
