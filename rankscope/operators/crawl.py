"""Crawl assembly: landed HTTP responses to ranked hits, bodies and reviews.

A crawl run issues requests of four kinds (search, product, reviews,
publisher); every attempt lands as one row.  These operators apply the
crawler's data rules to the landed rows:

* a request is (run_id, kind, request_key, page); its first counted
  successful attempt decides the outcome (``resolve_attempts``);
* search pages are concatenated up to the last page, and a failed page voids
  the query (``assemble_search_pages``);
* hits are de-duplicated per product and numbered (``rank_hits``);
* product bodies and review lists are attached to every ranked hit of the
  same run (``attach_products``, ``assemble_reviews``, ``attach_reviews``).

Every grouping is on request or query keys, whose groups are bounded by the
page and result sizes of one request, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.operators.joins import HOT_ROWS, fanout_join
from rankscope.schemas import REVIEW_ITEM, REVIEWS_BODY, SEARCH_BODY

REQUEST_KEYS = ["run_id", "kind", "request_key", "page"]

# One attempt plus this many retries count towards a request.
DEFAULT_MAX_RETRIES = 5

# Review lists are cut at this many reviews per product (-1: no cap).
DEFAULT_MAX_REVIEWS = 200


def is_success(status: Column, content_type: Column) -> Column:
    """Status 200 with a JSON content type."""
    return (status == 200) & F.coalesce(
        F.lower(content_type).startswith("application/json"), F.lit(False))


def attempt_summary(responses: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES,
                    keep_body: bool = True) -> DataFrame:
    """Per request: the first counted fatal attempt and the first counted
    success as ``struct(attempt, response_id, empty[, body])``.

    Both are minimums, so the summary of a union of deliveries is the
    minimum of the summaries: repeated deliveries count once, and the same
    aggregate serves batch jobs and streaming state (where the body is left
    out to keep the state small).
    """
    counted = F.col("attempt").between(1, 1 + max_retries)
    fatal = F.col("error").isNotNull() & (F.col("error") != "timeout")
    success = is_success(F.col("status"), F.col("content_type"))
    body = F.col("body")
    empty_body = body.isNull() | F.trim(body).isin("", "{}")
    first = [F.col("attempt"), F.col("response_id"), empty_body.alias("empty")]
    if keep_body:
        first.append(body.alias("body"))
    return responses.groupBy(*REQUEST_KEYS).agg(
        F.min(F.when(fatal & counted, F.col("attempt"))).alias("_stop_at"),
        F.min(F.when(success & counted, F.struct(*first))).alias("_first"),
    )


def request_outcomes(summary: DataFrame) -> DataFrame:
    """Attempt, response id and outcome (ok, empty, failed) of each request
    from its ``attempt_summary``; the body too when the summary has it.

    Attempts after one that ended with an error other than a timeout do not
    count.
    """
    usable = F.col("_first").isNotNull() & (
        F.col("_stop_at").isNull() | (F.col("_first.attempt") <= F.col("_stop_at")))
    cols = [
        *REQUEST_KEYS,
        F.when(usable, F.col("_first.attempt")).alias("attempt"),
        F.when(usable, F.col("_first.response_id")).alias("response_id"),
        F.when(~usable, F.lit("failed"))
        .when(F.col("_first.empty"), F.lit("empty"))
        .otherwise(F.lit("ok")).alias("outcome"),
    ]
    first_fields = summary.schema["_first"].dataType.fieldNames()
    if "body" in first_fields:
        cols.append(F.when(usable, F.col("_first.body")).alias("body"))
    return summary.select(*cols)


def resolved_requests(responses: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """One row per request with its first counted success, outcome and body.

    Attempts 1 .. 1 + max_retries count; attempts after one that ended with
    an error other than a timeout do not.  Repeated deliveries of an attempt
    are tie-broken by response_id.  A partial aggregate per request runs
    before the shuffle, so only one candidate per request and map task moves.
    """
    return request_outcomes(attempt_summary(responses, max_retries))


def resolve_attempts(responses: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Per requested page: the first counted successful attempt and outcome."""
    return request_outcomes(attempt_summary(responses, max_retries, keep_body=False))


def _page_window(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("page")


def assemble_search_pages(resolved: DataFrame) -> DataFrame:
    """Concatenated search hits per (run_id, query), in page then list order.

    Reading stops after the first page without a cursor; when any page up to
    that one is failed or missing, the query yields no rows.
    """
    pages = (
        resolved.filter(F.col("kind") == "search")
        .select("run_id", F.col("request_key").alias("query"), "page",
                (F.col("outcome") != "failed").alias("ok"),
                F.from_json("body", SEARCH_BODY).alias("b"))
    )
    whole = Window.partitionBy("run_id", "query")
    last_page = F.min(F.when(F.col("ok") & F.col("b.cursor").isNull(), F.col("page"))).over(whole)
    pages = pages.withColumn("_last", last_page)
    read_ok = F.sum(F.when(F.col("ok") & F.col("page").between(1, F.col("_last")), 1)
                    .otherwise(0)).over(whole)
    n_hits = F.coalesce(F.size("b.productsList"), F.lit(0))
    before = _page_window("run_id", "query").rowsBetween(Window.unboundedPreceding, -1)
    kept = (
        pages.withColumn("_read", read_ok)
        .filter(F.col("_last").isNotNull() & (F.col("_read") == F.col("_last"))
                & (F.col("page") >= 1) & (F.col("page") <= F.col("_last")))
        .withColumn("_offset", F.coalesce(F.sum(n_hits).over(before), F.lit(0)))
    )
    hits = kept.select("run_id", "query", "_offset",
                       F.posexplode("b.productsList").alias("_pos", "hit"))
    return hits.select(
        "run_id", "query",
        (F.col("_offset") + F.col("_pos") + 1).cast("long").alias("hit_seq"),
        F.col("hit.productId").alias("productId"),
        F.col("hit.title").alias("title"),
        F.col("hit.publisherName").alias("publisherName"),
    )


def rank_hits(hits: DataFrame) -> DataFrame:
    """Search rank per (run_id, query): first hit of each product, from 1.

    Both windows partition by (run_id, query) only, so the first-per-product
    test (previous row in product order has another id) and the numbering
    share one shuffle.
    """
    by_query = Window.partitionBy("run_id", "query")
    valid = hits.filter(F.col("productId").isNotNull() & (F.col("productId") != ""))
    first = (
        valid.withColumn("_prev", F.lag("productId").over(by_query.orderBy("productId", "hit_seq")))
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("productId")))
    )
    return first.select(
        "run_id", "query",
        F.row_number().over(by_query.orderBy("hit_seq")).cast("long").alias("position"),
        "productId",
    )


def fetch_worklist(ranked: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per run, distinct ranked products with no landed detail response."""
    landed = resolved.filter(
        (F.col("kind") == "product") & F.col("outcome").isin("ok", "empty")
    ).select("run_id", F.col("request_key").alias("productId"))
    wanted = ranked.select("run_id", "productId").distinct()
    return wanted.join(landed, ["run_id", "productId"], "left_anti")


def product_bodies(resolved: DataFrame) -> DataFrame:
    """Page-1 product detail outcome and body per (run_id, productId)."""
    return resolved.filter((F.col("kind") == "product") & (F.col("page") == 1)).select(
        "run_id", F.col("request_key").alias("productId"), "outcome", "body")


def attach_products(ranked: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each ranked hit with its product body from the same run.

    A body fans out to every query listing the product; a failed or missing
    fetch leaves it null, and an empty body is flagged.  The hits of a hot
    product are spread over several tasks.
    """
    joined = fanout_join(ranked, product_bodies(resolved), ["run_id", "productId"], "left")
    return joined.select(
        "run_id", "query", "position", "productId",
        F.when(F.col("outcome") == "ok", F.col("body")).alias("body"),
        F.coalesce(F.col("outcome") == "empty", F.lit(False)).alias("empty"),
    )


def assemble_reviews(resolved: DataFrame, max_reviews: int = DEFAULT_MAX_REVIEWS) -> DataFrame:
    """Review list per (run_id, productId), concatenated over linked pages.

    A page is read when it succeeded and the page before it said
    ``hasMorePages`` with ``nextPageNumber`` pointing at it; the first page
    that breaks the chain ends reading.  The window runs over page rows (a
    handful per product), and items are numbered by a running offset, so the
    explode that follows is narrow.
    """
    pages = resolved.filter(F.col("kind") == "reviews").select(
        "run_id", F.col("request_key").alias("productId"), "page",
        (F.col("outcome") != "failed").alias("ok"),
        F.from_json("body", REVIEWS_BODY).alias("b"),
    )
    w = _page_window("run_id", "productId")
    linked = (F.col("page") == 1) | (
        (F.lag("page").over(w) == F.col("page") - 1)
        & F.coalesce(F.lag("b.hasMorePages").over(w), F.lit(False))
        & (F.lag("b.nextPageNumber").over(w) == F.col("page"))
    )
    pages = pages.withColumn("_readable", F.col("ok") & F.coalesce(linked, F.lit(False)))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    n_items = F.coalesce(F.size("b.items"), F.lit(0))
    read = (
        pages.withColumn("_broken", F.sum(F.when(F.col("_readable"), 0).otherwise(1)).over(upto))
        .withColumn("_offset", F.coalesce(F.sum(n_items).over(before), F.lit(0)))
        .filter(F.col("_broken") == 0)
    )
    items = read.select("run_id", "productId", "_offset",
                        F.posexplode("b.items").alias("_pos", "item"))
    items = items.withColumn("review_seq", (F.col("_offset") + F.col("_pos") + 1).cast("long"))
    if max_reviews is not None and max_reviews >= 0:
        items = items.filter(F.col("review_seq") <= max_reviews)
    return items.select(
        "run_id", "productId", "review_seq",
        *[F.col(f"item.{f.name}").alias(f.name) for f in REVIEW_ITEM.fields],
    )


def attach_reviews(ranked: DataFrame, reviews: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Assembled reviews fanned out to every ranked hit of their product.

    A product ranked under more than ``hot_rows`` queries of one run has
    its fan-out split over salt buckets (see ``fanout_join``).
    """
    joined = fanout_join(ranked, reviews, ["run_id", "productId"], "inner", hot_rows)
    return joined.select(
        "run_id", "query", "position", "productId", "review_seq",
        *[f.name for f in REVIEW_ITEM.fields],
    )


def publisher_snapshot(hits: DataFrame, responses: DataFrame) -> DataFrame:
    """Per (run_id, query, publisher) of the search hits, its payload.

    The payload is the body of the publisher's first successful response in
    the run (lowest attempt, then response_id); null when none succeeded.
    Null, empty and blank publisher names are skipped.
    """
    names = (
        hits.filter(F.col("publisherName").isNotNull()
                    & (F.regexp_replace("publisherName", r"(?U)[\s\x1c-\x1f]", "") != ""))
        .select("run_id", "query", "publisherName").distinct()
    )
    firsts = (
        responses.filter((F.col("kind") == "publisher")
                         & is_success(F.col("status"), F.col("content_type")))
        .groupBy("run_id", F.col("request_key").alias("publisherName"))
        .agg(F.min(F.struct("attempt", "response_id", "body")).alias("_first"))
    )
    return names.join(firsts, ["run_id", "publisherName"], "left").select(
        "run_id", "query", "publisherName", F.col("_first.body").alias("payload"))


def crawl_failure_rates(resolved: DataFrame, responses: DataFrame) -> DataFrame:
    """Per (run_id, kind): requests, outcome counts, attempts, failure share."""
    outcomes = resolved.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == "empty").alias("empty"),
        F.count_if(F.col("outcome") == "failed").alias("failed"),
    )
    attempts = responses.groupBy("run_id", "kind").agg(F.count(F.lit(1)).alias("attempts"))
    return outcomes.join(attempts, ["run_id", "kind"], "left").select(
        "run_id", "kind", "requests", "ok", "empty", "failed",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        (F.col("failed") / F.col("requests")).alias("failure_rate"),
    )
