SELECT DISTINCT * FROM ${resumable_ingest}
