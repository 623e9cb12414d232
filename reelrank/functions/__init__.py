"""Column expressions shared by the readers and jobs."""
from reelrank.functions.text import int_text

__all__ = [ "int_text"]
