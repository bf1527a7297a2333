"""The contractor status report and its derived summaries and worklists."""
