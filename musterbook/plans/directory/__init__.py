"""Jobs that apply the directory change feed to the stored accounts and the report."""
