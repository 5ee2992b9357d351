"""Whole jobs over a folder of landed feeds."""
