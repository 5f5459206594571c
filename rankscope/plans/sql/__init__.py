"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file computes one job's result straight from the landed tables,
registered as views under their table names.  Tests run it next to the
Spark job and compare the two results.
"""

from __future__ import annotations

import re
from importlib import resources


# A query may name another file's result as ``@<name>``; the other file's
# query is put in its place as a subquery.
_INCLUDES = ("product_features", "resolved_requests", "assemble_search_pages", "rank_hits",
             "assemble_reviews", "crawl_failure_rates", "per_query_rmse", "model_weights",
             "best_model_per_query", "standardize_importance", "top_features",
             "feature_consensus", "resolve_attempts", "attach_products", "attach_reviews", "review_features")


# Jobs that read the responses of repeated crawls.
_RECRAWLED = ("rank_volatility", "review_burst_products")


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder, with included results
    written out."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for other in _INCLUDES:
        if f"@{other}" in text:
            text = text.replace(f"@{other}", f"({reference_sql(other)})")
    return re.sub(r"\bcrawl_responses\b", "recrawl_responses", text) if name in _RECRAWLED else text
