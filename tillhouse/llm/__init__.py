"""Text preprocessing for language model training: filtering, deduplication, scoring, search and tokenization.

Nothing else in the library imports this package. Its operators take a DataFrame with `doc_id` and `text`, read only
the columns they reference, and store intermediate tables under `spark.checkpoint.dir`.
"""
