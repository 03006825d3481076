"""End-to-end jobs that read a crawl and write to the given output folders and databases."""
