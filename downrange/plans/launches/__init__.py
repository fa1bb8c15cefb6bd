"""Jobs that build and refresh the cleaned launch table and report on launch records."""
