"""Preparing training text for language models: cleaning, selection, mixing and packing of document tables.

Every operator takes DataFrames and names of columns, works on whole tables and
whole texts, and returns a DataFrame. ``queries`` holds ready-made jobs over a
folder of tables.
"""
