"""Column functions shared by the jobs: canonical names, buckets, text forms."""
