"""Inputs: the uploaded line tables, the upload log, policies and raw CSV exports."""
