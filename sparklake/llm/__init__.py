"""Operators that turn raw text, pages and embeddings into training data:
filters, duplicate removal, search, mixing and packing, each a Spark job."""
