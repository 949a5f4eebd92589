"""Column-level building blocks: user-agent keys, fixed patterns, cart flags."""
