"""File sources and declared table schemas."""
