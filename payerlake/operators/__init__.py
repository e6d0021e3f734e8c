"""Generic DataFrame operators; they know nothing about health care."""
