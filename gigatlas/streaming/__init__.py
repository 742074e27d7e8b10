"""Jobs that incrementally update tables from batch deliveries or streams of raw postings."""
