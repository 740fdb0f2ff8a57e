"""Reports with exact metrics on activity, pages and editors."""
