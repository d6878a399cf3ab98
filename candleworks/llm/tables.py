"""The corpus tables and their declared schemas."""

from candleworks.sources.tables import Source

DOCUMENTS = Source(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    holds_documents=True,
)
LABELS = Source("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Source("benchmark", "item_id bigint, text string")
PAGES = Source("pages", "page_id bigint, url string, html string", holds_documents=True)
