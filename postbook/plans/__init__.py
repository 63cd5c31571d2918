"""Jobs: each reads a warehouse directory and runs one operator chain end to end."""
