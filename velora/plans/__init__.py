"""Jobs: each reads the named tables under a folder and runs operators."""
