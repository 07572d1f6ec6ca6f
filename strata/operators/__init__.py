"""Reusable DataFrame -> DataFrame operators of the warehouse."""
