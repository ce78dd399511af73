"""Readers: tables folders, files of detected format, workbooks, databases and paged APIs."""
