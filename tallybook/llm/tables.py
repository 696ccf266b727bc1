"""The corpus tables and their declared schemas."""

from tallybook.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Binary labels (0 or 1) for a subset of the documents.
LABELS = Table("labels", "doc_id bigint, quality bigint, toxic bigint")

# Evaluation items that must be excluded from the training data. A missing answer column is read as null.
BENCHMARK = Table("benchmark", "item_id bigint, text string, answer string")

# Raw crawled web pages.
PAGES = Table("pages", "page_id bigint, url string, html string")

EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")

CORPUS_TABLES = (DOCUMENTS, LABELS, BENCHMARK, PAGES, EMBEDDINGS)
