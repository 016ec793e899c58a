"""Warehouse load pipelines, from CSV files through staging and the star schema to the marts."""
