"""Inputs: the landing table of fetched pages, the paged source, raw JSON folders."""
