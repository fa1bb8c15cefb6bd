"""Scrape launch records from stored web pages, and monitor those pages for changes."""
