"""Column functions: JSON typing, masking and calendar attributes."""
