"""Sources: reading stage files as lines and landing them as typed rows."""
