"""End-to-end jobs over a folder of stored tables: each takes a session and the
folder and returns a DataFrame (writing jobs also store their outputs)."""
