"""Reports on search results: how steady they are, who is seen in them, what well-ranked listings
say, and which search terms repeat each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_PLACES = 10

# A burst of reviews has at least this growth and this many times the usual one, and the product
# has at least so many growths to compare with.
LEAST_GROWTH = 20
TIMES_USUAL = 5
LEAST_GROWTHS = 3

# Two search terms repeat each other if their lists overlap by this share in every run.
LEAST_OVERLAP = 0.5


def rank_volatility(ranked: DataFrame) -> DataFrame:
    """Per query and pair of its consecutive runs: products kept, entered and dropped, and how far
    the kept ones moved."""
    runs = ranked.select("query", "run_id").distinct()
    by_query = Window.partitionBy("query").orderBy("run_id")
    pairs = runs.select("query", "run_id", F.lag("run_id").over(by_query).alias("previous_run_id"),
                        F.lead("run_id").over(by_query).alias("next_run_id"))
    # Each row counts in its own run and, as a former place, in the next one.
    rows = ranked.join(pairs, ["query", "run_id"])
    now = rows.select("query", "run_id", "productId", F.col("position").alias("now"), F.lit(None).cast("long").alias("before"))
    former = rows.filter("next_run_id is not null").select(
        "query", F.col("next_run_id").alias("run_id"), "productId", F.lit(None).cast("long"), "position")
    places = now.union(former).groupBy("query", "run_id", "productId").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    move = F.abs(F.col("now") - F.col("before"))
    found = places.groupBy("query", "run_id").agg(
        F.count(move).alias("kept"), F.count_if(F.col("before").isNull()).alias("entered"),
        F.count_if(F.col("now").isNull()).alias("dropped"), F.avg((move > 0).cast("double")).alias("changed_share"),
        F.avg(move).alias("mean_move"))
    return pairs.filter("previous_run_id is not null").join(found, ["query", "run_id"]).select(
        "query", "run_id", "previous_run_id", "kept", "entered", "dropped", "changed_share", "mean_move")


def review_bursts(resolved: DataFrame) -> DataFrame:
    """Products whose review count grows far more than usual between consecutive runs.  Counts come
    from the first page of reviews; the usual growth is the median of all of the product's."""
    run_ids = resolved.select("run_id").distinct()
    # One row per crawl run of the whole table.
    before = run_ids.select("run_id", F.lag("run_id").over(Window.orderBy("run_id")).alias("previous_run_id"))
    counts = resolved.filter("kind = 'reviews' and page = 1 and outcome != 'failed'").select(
        "run_id", F.col("request_key").alias("productId"),
        F.get_json_object("body", "$.totalCount").try_cast("long").alias("review_count")).filter("review_count is not null")
    last = Window.partitionBy("productId").orderBy("run_id")
    grown = (counts.join(before, "run_id")
             .withColumns({"last_run": F.lag("run_id").over(last), "previous_review_count": F.lag("review_count").over(last)})
             .filter("last_run = previous_run_id")
             .withColumn("growth", F.col("review_count") - F.col("previous_review_count")))
    product = Window.partitionBy("productId")
    usual = grown.withColumns({"usual_growth": F.median("growth").over(product), "growths": F.count("*").over(product)})
    burst = (F.col("growths") >= LEAST_GROWTHS) & (F.col("growth") >= LEAST_GROWTH) \
        & (F.col("growth") > TIMES_USUAL * F.col("usual_growth"))
    return usual.filter(burst).select("productId", "run_id", "previous_run_id", "review_count", "previous_review_count",
                                      "growth", "usual_growth")


def publisher_visibility(ranked: DataFrame, hits: DataFrame) -> DataFrame:
    """Per run and publisher: queries, products, best position and share of the top places."""
    names = hits.groupBy("run_id", "query", "productId").agg(F.min_by("publisherName", "hit_seq").alias("publisherName"))
    places = ranked.join(names, ["run_id", "query", "productId"])
    top = F.col("position") <= TOP_PLACES
    # Blanks are whatever white space Unicode has.
    named = places.filter(F.regexp_like("publisherName", F.lit(r"(?U)\S")))
    found = named.groupBy("run_id", "publisherName").agg(
        F.countDistinct("query").alias("queries"), F.countDistinct("productId").alias("products"),
        F.min("position").alias("best_position"), F.count_if(top).alias("top_places"))
    totals = places.groupBy("run_id").agg(F.count_if(top).alias("all_places"))
    return found.join(totals, "run_id").withColumn("top_share", F.col("top_places") / F.col("all_places")).drop("all_places")


def top_rank_terms(terms: DataFrame, docs: DataFrame, least_docs: int = 2) -> DataFrame:
    """Per query and term: in how many listings of the best places it occurs, and in how many further
    down.  ``terms`` has one row per listing and term, ``docs`` one per listing."""
    top = F.col("position") <= TOP_PLACES
    sizes = docs.groupBy("query").agg(F.count_if(top).alias("tops"), F.count_if(~top).alias("rests")).withColumnRenamed("query", "_q")
    found = terms.groupBy("query", F.col("token").alias("term")).agg(
        F.count_if(top).alias("top_documents"), F.count_if(~top).alias("rest_documents"))
    found = found.filter(F.col("top_documents") + F.col("rest_documents") >= least_docs)
    share = lambda part, all_: F.when(F.col(all_) > 0, F.col(part) / F.col(all_))
    return found.join(sizes, F.col("query").eqNullSafe(F.col("_q"))).select(
        "query", "term", "top_documents", "rest_documents", share("top_documents", "tops").alias("top_share"),
        share("rest_documents", "rests").alias("rest_share")).withColumn("difference", F.col("top_share") - F.col("rest_share"))


def redundant_queries(records: DataFrame, least: float = LEAST_OVERLAP) -> DataFrame:
    """Pairs of search terms whose lists of products overlap by ``least`` or more in every run that
    has both.

    Lists that overlap so much share a product among the rarest of each: of n products, the n -
    least * n + 1 that the fewest lists hold. Only these are joined, so a product that most terms
    return brings no pairs."""
    placed = records.filter("query is not null").select("run_id", "query", "productId").distinct()
    spread = placed.groupBy("run_id", "productId").agg(F.count("*").alias("lists"))
    lists = placed.join(spread, ["run_id", "productId"]).groupBy("run_id", "query").agg(
        F.array_sort(F.collect_list(F.struct("lists", "productId"))).getField("productId").alias("products"))
    size = F.size("products")
    rare = lists.select("run_id", "query", F.explode(F.slice("products", F.lit(1), (size - F.ceil(size * least) + 1).cast("int")))
                        .alias("productId"))
    other = rare.withColumnRenamed("query", "other_query")
    pairs = rare.join(other, ["run_id", "productId"]).filter("query < other_query").select("query", "other_query").distinct()
    both = pairs.join(lists, "query").join(
        lists.select("run_id", F.col("query").alias("other_query"), F.col("products").alias("others")), ["run_id", "other_query"])
    shared = F.size(F.array_intersect("products", "others"))
    overlap = both.select("query", "other_query", (shared / (size + F.size("others") - shared)).alias("overlap"))
    return overlap.groupBy("query", "other_query").agg(
        F.count("*").alias("runs"), F.min("overlap").alias("min_overlap"), F.avg("overlap").alias("mean_overlap")) \
        .filter(F.col("min_overlap") >= least)
