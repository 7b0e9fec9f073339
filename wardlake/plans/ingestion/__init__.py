"""Change log ingestion, staging and curation."""
